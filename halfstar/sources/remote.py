"""File system access for Python workers, which have no Hadoop client."""

import re

from pyarrow.fs import FileSystem, SubTreeFileSystem

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)


def open_filesystem(uri: str) -> FileSystem:
    """Return a PyArrow file system rooted at a local, HDFS, S3, GCS or Azure URI."""
    filesystem, root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return SubTreeFileSystem(root, filesystem)
