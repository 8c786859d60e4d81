"""Consume a topic across producer restarts.

Each producer run resets its topic, with offsets starting at 0. ``RunFollower`` consumes the runs
sequentially, each with its own stream and checkpoint, while its output tables persist across runs.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from streamtally.sources.locations import Location
from streamtally.sources.topics import FolderTopic, Topic
from streamtally.streaming.jobs import ConsumerGroup, StreamJob

# Callback that adds the queries for one run, given that run's job, topic and run number.
RunReader = Callable[[StreamJob, Topic, int], StreamJob]

_POLL_SECONDS = 0.2


class RunFollower(StreamJob):
    """A job that detects each new run of a topic and switches to it after draining the old one.

    A new group starts at the current run. An existing group resumes the run where it stopped, then
    consumes every later run. Per-run data is stored in ``runs/N``.
    """

    def __init__(self, topic: FolderTopic, group: ConsumerGroup, job_name: str) -> None:
        home = (
            Location(topic.spark, group.folder)
            / group.name
            / job_name
            / topic.folder_id()
        )
        super().__init__(home, group.follow)
        self._topic, self._runs = topic, home / "runs"
        self._run_being_read = 0
        self._stopping = threading.Event()
        self._worker: threading.Thread | None = None
        self._failure: Exception | None = None

    def start_with(self, read_run: RunReader) -> RunFollower:
        """Start consuming in a background thread and return immediately."""
        first_run_no = max(map(int, self._runs.names()), default=self._topic.run_no())
        (self._runs / str(first_run_no)).make_folder()
        self._worker = threading.Thread(
            target=self._read_from, args=(first_run_no, read_run), daemon=True
        )
        self._worker.start()
        return self

    def catch_up(self) -> RunFollower:
        """Block until all currently available messages are consumed. The job keeps running."""
        latest_run_no = self._topic.run_no()
        self._poll(lambda: self._run_being_read >= latest_run_no)
        for query in self.queries:
            query.processAllAvailable()
        return self

    def stop_when_caught_up(self) -> RunFollower:
        """Consume all currently available messages, then stop."""
        return self.catch_up().wait(lambda: True)

    def stop(self) -> None:
        """Stop immediately. An interrupted batch is reprocessed on the next start."""
        self._stopping.set()
        if self._worker:
            self._worker.join()

    def _poll(self, until: Callable[[], bool]) -> None:
        while self._worker.is_alive() and not until():
            self._worker.join(_POLL_SECONDS)
        if self._failure:
            raise self._failure

    def _read_from(self, run_no: int, read_run: RunReader) -> None:
        try:
            while self._finish_run(run_no, read_run):
                run_no += 1
        except Exception as exc:
            self._failure = exc

    def _finish_run(self, run_no: int, read_run: RunReader) -> bool:
        """Consume one run and return whether to continue with the next."""

        def is_superseded() -> bool:
            return self._topic.run_no() > run_no

        was_superseded = is_superseded()
        job = StreamJob(
            self._runs / str(run_no), follow=self.follow and not was_superseded
        )
        read_run(job, self._topic.at_run(run_no), run_no).start()
        self.tables = self.tables | job.tables
        self.queries, self._run_being_read = job.queries, run_no

        def is_done() -> bool:
            if self._stopping.wait(_POLL_SECONDS):
                return True
            if not (job.follow and is_superseded()):
                return False
            for query in job.queries:
                query.processAllAvailable()
            return True

        job.wait(is_done)
        return not self._stopping.is_set() and (
            is_superseded() if job.follow else was_superseded
        )
