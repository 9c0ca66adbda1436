"""Tests for ZIP archive ingestion. All archives, including the corrupt ones, are synthetic."""

import io
import time
import zipfile
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from halfstar.plans import ingest
from halfstar.queries import deliveries
from halfstar.sources import unzip
from halfstar.sources.outputs import Output
from halfstar.streaming import files as file_streams
from halfstar.streaming.ingest import ingest_archive_stream
from halfstar.streaming.tables import StreamTable
from tests.helpers import assert_same_rows, to_tuples, write_files, make_zip
from tests.odd_tables import write_tables

FIRST_ARCHIVE = make_zip(
    {
        "a/ratings.dat": "1::10::4::100\r\n2::20::NA::\r\rcut::short\n",
        "a/movies.dat": b"10::Old (1990)::Drama\n20::First::X\n20::Caf\xe9 (1991)::Comedy\n",
        "a/ratings.dat.bak": "9::9::1::1\n",
        "a/Ratings.dat": "9::9::1::1\n",
    }
)
SECOND_ARCHIVE = make_zip(
    {
        "ratings.dat": "3::30::2.5::300\n3::::1::1",
        "b/movies.dat": "10::New (1990)\nx::no id::Drama\n",
    }
)
ARCHIVE_WITHOUT_MOVIES = make_zip({"ratings.dat": ""})

CORRUPT_ARCHIVES = {
    "empty_file": b"",
    "not_a_complete_zip": FIRST_ARCHIVE[:-30],
    "corrupt_member": make_zip(
        {"ratings.dat": "", "notes": "fine"}, zipfile.ZIP_STORED
    ).replace(b"fine", b"torn"),
    "repeated_member": make_zip(
        {"ratings.dat": "1::1::1::1", "ratings.daX": ""}
    ).replace(b"daX", b"dat"),
}


def detect_corruption(content: bytes) -> str | None:
    *_, status_row = unzip.read_archive_rows(pa.BufferReader(content), ["ratings.dat"])
    return status_row["damage"]


@pytest.fixture
def folder(tmp_path):
    files = {
        "drop-9.zip": FIRST_ARCHIVE,
        "late one é/drop-10.ZIP": SECOND_ARCHIVE,
        "drop-3.zip": SECOND_ARCHIVE,
        "readme.txt": "no archive",
    }
    files |= {
        f"bad {20 + i}.zip": content
        for i, content in enumerate(CORRUPT_ARCHIVES.values())
    }
    return write_files(tmp_path / "landing", files)


@pytest.mark.parametrize("reason", CORRUPT_ARCHIVES)
def test_reports_corruption_reason(reason):
    assert detect_corruption(CORRUPT_ARCHIVES[reason]) == reason


def test_single_byte_corruption_never_raises():
    for position in range(len(FIRST_ARCHIVE)):
        for mask in (0x01, 0x08, 0xFF):
            corrupted = bytearray(FIRST_ARCHIVE)
            corrupted[position] ^= mask
            assert detect_corruption(bytes(corrupted)) in (None, *CORRUPT_ARCHIVES)


def test_storage_error_is_not_reported_as_corruption():
    class FailOnSecondPassReader(io.BytesIO):
        n_read = 0

        def read(self, size=-1):
            self.n_read += size
            if self.n_read > len(self.getvalue()):
                raise OSError("connection lost")
            return super().read(size)

    large_archive = make_zip(
        {"ratings.dat": "1::1::1::1\n" * unzip.READ_BYTES}, zipfile.ZIP_STORED
    )
    with pytest.raises(unzip.StorageError):
        list(
            unzip.read_archive_rows(
                pa.PythonFile(FailOnSecondPassReader(large_archive), mode="r"), []
            )
        )


def test_unrelated_files_do_not_change_archive_ids_or_titles(tmp_path, out):
    folder = write_files(
        tmp_path / "landing",
        {"2.zip": FIRST_ARCHIVE, "10.zip": SECOND_ARCHIVE, "-4.zip": SECOND_ARCHIVE},
    )
    initial_rows = to_tuples(ingest.ingest_archives(folder, out))
    assert {(2, "New (1990)"), (10, None), (-4, None)} < {
        (row[0], row[5]) for row in initial_rows
    }

    unrelated_archive = make_zip({"movies.dat": "10::Stray (1990)::X"})
    write_files(
        Path(folder),
        {
            "notes.zip": b"junk",
            "zzz.zip": unrelated_archive,
            "again/2.zip": unrelated_archive,
            f"{10**19}.zip": unrelated_archive,
        },
    )
    assert_same_rows(ingest.ingest_archives(folder, out), initial_rows)
    assert_same_rows(out.read("damaged_archives").select("path"), [("notes.zip",)])


def test_corruption_in_later_member_discards_all_archive_lines(tmp_path, out):
    members = {"ratings.dat": "1::1::1::1\n" * 10_000, "notes": "fine"}
    corrupt_archive = make_zip(members, zipfile.ZIP_STORED).replace(b"fine", b"torn")
    assert ingest.extract_members(
        write_files(tmp_path / "landing", {"1.zip": corrupt_archive}), out
    ).isEmpty()


def test_hidden_and_oversized_archives_are_loaded(tmp_path, out):
    folder = write_files(
        tmp_path / "landing",
        {
            "_3.zip": SECOND_ARCHIVE,
            ".late/_in/4.zip": FIRST_ARCHIVE,
            "a+b 100%/5.zip": FIRST_ARCHIVE,
        },
    )
    # ZIP allows arbitrary leading data, so a sparse file can exceed 2 GiB without using that much disk space.
    with open(Path(folder, "6.zip"), "wb") as file:
        file.seek(2**31)
        file.write(make_zip({"ratings.dat": "6::60::1::1"}))
    assert sorted(
        row.archive_id for row in ingest.ingest_archives(folder, out).collect()
    ) == [3, 3, 4, 4, 5, 5, 6]
    streamed_df = ingest_archive_stream(
        folder, Output(out.spark, out.path("live"))
    ).finish()
    assert sorted(row.user_id for row in streamed_df.collect()) == [1, 2, 3, 3, 6]


def test_extracts_members_as_numbered_lines(folder, out):
    lines_df = ingest.extract_members(folder, out).where(
        "archive_id = 9 AND member != 'a/movies.dat'"
    )
    expected_lines = ["1::10::4::100", "2::20::NA::", "", "cut::short"]
    assert_same_rows(
        lines_df,
        [
            (9, "a/ratings.dat", line_no, line)
            for line_no, line in enumerate(expected_lines, start=1)
        ],
    )
    assert_same_rows(
        out.read("damaged_archives").select("archive_id", "reason"),
        list(enumerate(CORRUPT_ARCHIVES, start=20)),
    )


def test_extracts_large_members_and_long_lines_intact(tmp_path, out):
    lines = [f"{i}é\x0b\N{LINE SEPARATOR}" * (i % 4) for i in range(30_000)] + [
        "x" * 5 * unzip.BLOCK_CHARS,
        "",
        "last",
    ]
    folder = write_files(
        tmp_path / "landing",
        {"export.zip": make_zip({"movies.dat": "\r\n".join(lines)})},
    )
    assert sorted(
        to_tuples(ingest.extract_members(folder, out).select("line_no", "line"))
    ) == list(enumerate(lines, 1))


def test_ingest_keeps_latest_catalogue_record_and_is_idempotent(folder, out):
    expected = [
        (9, 1, 10, 4.0, 100, "New (1990)", ""),
        (9, 2, 20, None, None, "Caf\N{REPLACEMENT CHARACTER} (1991)", "Comedy"),
    ]
    for archive_id in (3, 10):
        expected += [
            (archive_id, 3, 30, 2.5, 300, None, None),
            (archive_id, 3, None, 1.0, 1, None, None),
        ]
    assert_same_rows(ingest.ingest_archives(folder, out), expected)
    assert_same_rows(ingest.ingest_archives(folder, out), expected)
    assert_same_rows(out.read("catalogue").select("item_id"), [(10,), (20,)])
    expected_malformed = [
        (9, "a/ratings.dat", 3, "", "blank"),
        (9, "a/ratings.dat", 4, "cut::short", "bad_shape"),
    ]
    assert_same_rows(out.read("malformed_lines"), expected_malformed)


def test_folder_without_archives_returns_empty_result(tmp_path, out):
    assert ingest.ingest_archives(
        write_files(tmp_path / "landing", {"readme.txt": ""}), out
    ).isEmpty()


def test_audit_reports_status_line_counts_and_duplicates(spark, tmp_path):
    cases = [
        (FIRST_ARCHIVE, "ok", 4, 3, None),
        (ARCHIVE_WITHOUT_MOVIES, "no_movies", 0, 0, None),
        (make_zip({}), "no_ratings", 0, 0, None),
        (
            make_zip(
                {"a/ratings.dat": "\n", "b/ratings.dat": "x\ny", "movies.dat": ""}
            ),
            "ok",
            3,
            0,
            None,
        ),
        (b"", "damaged", None, None, None),
        (FIRST_ARCHIVE, "ok", 4, 3, 0),
        (b"", "damaged", None, None, 4),
    ]
    data_dir = write_tables(
        tmp_path,
        {"rating_archives": [(i, "same.zip", row[0]) for i, row in enumerate(cases)]},
    )
    expected = [(i, len(content), *rest) for i, (content, *rest) in enumerate(cases)]
    assert_same_rows(deliveries.audit_archives(spark, data_dir), expected)


def test_stream_loads_each_archive_exactly_once_after_crash(tmp_path, out, crash_once):
    folder = write_files(
        tmp_path / "landing",
        {"a.zip": FIRST_ARCHIVE, "b.zip": FIRST_ARCHIVE, "empty.zip": b""},
    )
    assert ingest_archive_stream(folder, out).finish().count() == 2

    write_files(
        tmp_path / "landing",
        {
            "0.zip": FIRST_ARCHIVE,
            "c.zip": SECOND_ARCHIVE,
            "cut.zip": FIRST_ARCHIVE[:-30],
        },
    )
    with crash_once(before_writing="archives"):
        ingest_archive_stream(folder, out).finish()
    expected = [
        (1, 10, 4.0, 100),
        (2, 20, None, None),
        (3, 30, 2.5, 300),
        (3, None, 1.0, 1),
    ]
    assert_same_rows(ingest_archive_stream(folder, out).finish(), expected)

    status_df = (
        StreamTable.open(out, "archives")
        .read()
        .selectExpr("substring_index(path, '/', -1)", "status")
    )
    expected_statuses = {
        "a": "loaded",
        "b": "copy",
        "empty": "damaged",
        "0": "copy",
        "c": "loaded",
        "cut": "damaged",
    }
    assert_same_rows(
        status_df,
        [(f"{name}.zip", status) for name, status in expected_statuses.items()],
    )


def test_stream_detects_new_files_when_all_are_hidden_or_empty(tmp_path, out):
    for files in (
        {"1.zip": FIRST_ARCHIVE},
        {"_2.zip": SECOND_ARCHIVE, "3.zip": b""},
        {},
    ):
        ratings_df = ingest_archive_stream(
            write_files(tmp_path / "landing", files), out
        ).finish()
    status_df = StreamTable.open(out, "archives").read().select("path", "status")
    assert_same_rows(
        status_df, [("1.zip", "loaded"), ("_2.zip", "loaded"), ("3.zip", "damaged")]
    )
    assert (ratings_df.count(), out.table("archives").count()) == (4, 2)


def wait_for(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_idle_stream_skips_micro_batches_and_file_listing(tmp_path, out, monkeypatch):
    monkeypatch.setattr(file_streams, "list_files", Mock(wraps=file_streams.list_files))
    job = ingest_archive_stream(
        write_files(tmp_path / "landing", {"1.zip": FIRST_ARCHIVE}),
        out,
        "50 milliseconds",
    )
    try:
        job.stream.processAllAvailable()
        time.sleep(1)
        assert (file_streams.list_files.call_count, job.result().count()) == (1, 2)
        assert [
            path.name
            for path in Path(out.path("checkpoints/archives/offsets")).glob("[0-9]*")
        ] == ["0"]
    finally:
        job.stream.stop()


def test_running_stream_periodically_scans_for_hidden_files(tmp_path, out):
    folder = write_files(tmp_path / "landing", {"draft": SECOND_ARCHIVE})
    job = ingest_archive_stream(folder, out, "50 milliseconds", sweep_seconds=1)
    try:
        Path(folder, "draft").rename(Path(folder, "_2.zip"))
        wait_for(out.table("archives").count)
        assert_same_rows(
            StreamTable.open(out, "archives").read().select("path", "status"),
            [("_2.zip", "loaded")],
        )
    finally:
        job.stream.stop()
