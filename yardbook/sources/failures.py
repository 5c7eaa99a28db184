"""Exception types for data and storage failures, and one-line summaries of their root cause."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from yardbook.sources.schemas import MissingColumns

# Errors caused by bad data or storage, as opposed to bugs in the calling code.
DATA_ERRORS = (PySparkException, Py4JJavaError, MissingColumns, OSError)

_ERROR_CONDITION_PATTERN = re.compile(r"\[[A-Z][A-Z_.]+\] .*")
_PYTHON_TRACEBACK_PATTERN = re.compile(
    r'.*\n  File "[^\n]*(?:\n [^\n]*)*\n(\S[^\n]*)', re.DOTALL
)


def _iter_error_chain(error: Exception) -> Iterator[str]:
    """Yield the error's message, followed by those of its chained Java causes."""
    throwable = getattr(error, "java_exception", None)
    yield str(error) if throwable is None else throwable.toString()
    throwable = throwable or getattr(error, "_origin", None)
    while throwable is not None and (throwable := throwable.getCause()) is not None:
        yield throwable.toString()


def _summarize_error(message: str) -> str:
    """Return a Python traceback's exception line, else Spark's error condition, else line one."""
    if traceback_match := _PYTHON_TRACEBACK_PATTERN.match(message):
        return traceback_match[1]
    condition_match = _ERROR_CONDITION_PATTERN.search(message)
    return condition_match[0] if condition_match else message.strip().partition("\n")[0]


def describe_failure(error: Exception) -> str:
    """Summarize an error in one line, appending the root cause if not already included."""
    chain = [_summarize_error(message) for message in _iter_error_chain(error)]
    summary = chain[0] or type(error).__name__
    root_cause = chain[-1]
    return summary if root_cause in summary else f"{summary} Caused by {root_cause}"
