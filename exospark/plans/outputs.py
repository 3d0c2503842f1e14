"""Job output directories with completion markers, so a restarted job skips completed outputs."""

import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from exospark.runtime import materialize, new_scratch_path, releasing_shuffles
from exospark.sources.files import (
    SUCCESS,
    exists,
    list_entries,
    qualify_path,
    read_metadata_file,
    write_note,
)
from exospark.sources.stores import load_table, save_table

_FINISHED_MARKER = "_FINISHED"
_MAX_CONCURRENT_STEPS = 16


def require_complete(spark: SparkSession, directory: str) -> str:
    """Return ``directory`` if it has a ``_SUCCESS`` marker, otherwise raise ``FileNotFoundError``."""
    if not exists(f"{qualify_path(spark, directory)}/{SUCCESS}"):
        raise FileNotFoundError(f"{directory} is incomplete: it has no {SUCCESS} file.")
    return directory


def _fingerprint(
    spark: SparkSession, inputs: Iterable[str | None], settings: object
) -> str:
    file_stats = [
        (entry.path, entry.size, entry.mtime_ns)
        for path in inputs
        if path
        for entry in list_entries(qualify_path(spark, path), recursive=True)
        if entry.is_file and entry.base_name not in (SUCCESS, _FINISHED_MARKER)
    ]
    return hashlib.sha256(repr((file_stats, settings)).encode()).hexdigest()


class RunFolder:
    """Context manager that writes each job output to its own subdirectory and waits for all writes on exit.

    A completed output has a marker with a fingerprint of the job's input files and settings. An output without a
    matching marker, after an interrupted job or a fingerprint change, is rewritten; see ``prepare_output_path``.
    Steps exchange persisted results, so shuffle files are released after each step instead of accumulating.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: Iterable[str | None] = (),
        settings: object = None,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._fingerprint = _fingerprint(spark, inputs, settings)
        self._threads = ThreadPoolExecutor(_MAX_CONCURRENT_STEPS)
        self._steps: list[Future] = []
        self._writes: dict[str, Future] = {}
        self._open = ExitStack()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "RunFolder":
        """Create a ``RunFolder`` at a new scratch path in the session's shared storage."""
        return cls(spark, new_scratch_path(spark, label))

    def __enter__(self) -> "RunFolder":
        self._open.enter_context(releasing_shuffles(self.spark))
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            while self._steps and error is None:
                self._steps.pop(0).result()
        finally:
            with self._open:
                self._threads.shutdown(cancel_futures=True)

    def meanwhile(self, step: Callable[[], object]) -> Future:
        """Run a step in the background. Use this when the job's next steps don't depend on it."""
        future = self._threads.submit(inheritable_thread_target(self.spark)(step))
        self._steps.append(future)
        return future

    def path(self, name: str) -> str:
        """Return an output's path, blocking until any pending write to it completes."""
        if name in self._writes:
            self._writes[name].result()
        return f"{self.root}/{name}"

    def finished(self, *names: str) -> bool:
        """Return whether all named outputs are complete for the current inputs and settings."""
        return all(
            read_metadata_file(f"{self.root}/{name}/{_FINISHED_MARKER}")
            == self._fingerprint
            for name in names
        )

    def export(self, name: str, write: Callable[[str], None]) -> None:
        """Run ``write(path)`` in the background, unless the output is already complete."""
        marker_path = f"{self.root}/{name}/{_FINISHED_MARKER}"

        def write_and_mark() -> None:
            if exists(marker_path):
                write_note(marker_path, "")
            write(f"{self.root}/{name}")
            write_note(marker_path, self._fingerprint)

        if not self.finished(name):
            self._writes[name] = self.meanwhile(write_and_mark)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write an output as a Parquet table and read it back; ``build`` is skipped if it is already complete."""
        self.export(name, lambda path: save_table(build(), path))
        return load_table(self.spark, self.path(name))

    def keep(
        self,
        name: str,
        build: Callable[[], DataFrame],
        write: Callable[[DataFrame, str], None] = save_table,
        read: Callable[[SparkSession, str], DataFrame] = load_table,
    ) -> DataFrame:
        """Checkpoint a result for downstream steps and write its sorted or formatted output in the background."""
        if self.finished(name):
            return read(self.spark, self.path(name))
        result = materialize(build())
        self.export(name, lambda path: write(result, path))
        return result
