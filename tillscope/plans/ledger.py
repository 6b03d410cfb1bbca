"""Persistent tracking of the completed stages of a run."""

from urllib.parse import quote

from tillscope.filesystem import Location
from tillscope.scratch import make_unique_name


class RunLedger:
    """Track completed stages with marker files at ``<folder>/run=<run id>/<attempt>/<stage>``.

    All runs write to the same lake folders, so a marker is valid only until another attempt
    starts. ``<folder>/latest`` points to the most recently started attempt. With ``resume``, a run
    continues that attempt if the run ID matches; otherwise it starts a new one.
    """

    def __init__(self, folder: Location, run_id: str, resume: bool):
        latest = folder / "latest"
        run_prefix = f"run={quote(run_id, safe='')}/"
        attempt = latest.read_text() if resume and latest.exists() else ""
        if not attempt.startswith(run_prefix):
            attempt = run_prefix + make_unique_name("attempt")
            latest.write_text(attempt)
        self.attempt = attempt.removeprefix(run_prefix)
        self._markers = folder / attempt

    def is_finished(self, stage: str) -> bool:
        return (self._markers / stage).exists()

    def record(self, stage: str) -> None:
        (self._markers / stage).write_text("")
