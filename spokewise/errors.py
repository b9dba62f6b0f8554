"""Exception types that callers are expected to handle separately."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised in Python when a Spark job or file system call fails.
JOB_FAILURES = (PySparkException, Py4JJavaError, OSError)


class FeedError(RuntimeError):
    """The landed documents could not be read. Nothing was written."""


class WriteError(RuntimeError):
    """Writing to the target failed after all retries. The job is safe to rerun."""


class RewrittenSourceError(RuntimeError):
    """Days a stream may have already processed were rewritten. It stopped before reprocessing them."""


class BuildError(RuntimeError):
    """Some models failed or were skipped. Their existing tables are unchanged."""

    def __init__(self, failed: dict[str, BaseException], skipped: list[str]):
        self.failed = failed
        self.skipped = skipped
        super().__init__(
            f"failed models: {sorted(failed)}; skipped models: {sorted(skipped)}"
        )
