"""Stage-level checkpointing, so that a long-running job can resume after an interruption."""

import logging
import threading
from collections.abc import Callable

from halfstar.sources.outputs import Output, VersionLog

_log = logging.getLogger(__name__)


class ProgressTracker:
    """Track a job's completed stages in its output folder.

    The `fingerprint` identifies the job's input and settings. If it differs from the recorded one,
    progress is reset and every stage runs again.
    """

    def __init__(self, out: Output, fingerprint: str) -> None:
        self._record = VersionLog(out.spark, out.path("progress"))
        self._fingerprint = fingerprint
        self._lock = threading.Lock()
        if self._record.latest_notes().get("fingerprint") != fingerprint:
            self._record.commit(fingerprint=fingerprint, finished=[])
        self._finished: list[str] = self._record.latest_notes()["finished"]

    def run(self, name: str, stage_fn: Callable[..., object], *args: object) -> None:
        """Run a stage unless it has already completed. Independent stages may run concurrently."""
        if name in self._finished:
            _log.info("stage %s is already finished", name)
            return
        _log.info("running stage %s", name)
        stage_fn(*args)
        with self._lock:
            self._finished.append(name)
            self._record.commit(fingerprint=self._fingerprint, finished=self._finished)
