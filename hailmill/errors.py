"""Types and helpers for errors that jobs report without aborting."""

import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException

SPARK_ERRORS = (CapturedException, Py4JJavaError)
"""What PySpark raises when a file cannot be read or a job fails."""


class DocumentError(Exception):
    """A saved document is missing, unreadable or incomplete."""


def raise_on_errors(errors: Mapping[object, str]) -> None:
    """Raise if a job reported errors, for callers that require every period to succeed."""
    if errors:
        raise RuntimeError(
            "; ".join(f"{period}: {error}" for period, error in errors.items())
        )


def has_error_condition(error: Exception, condition: str) -> bool:
    """Return whether a Spark error or any of its causes has this error condition or a subcondition."""
    return re.search(rf"\[{condition}[].]", str(error)) is not None


def summarise_error(error: Exception) -> str:
    """Summarise a Spark error in one line, preferring the first that names an error condition."""
    message = str(error)
    if condition_match := re.search(r"\[[A-Z]+_[A-Z_.]+\].*", message):
        message = condition_match.group()
    elif isinstance(error, Py4JJavaError):
        message = error.java_exception.toString()
    return (message.strip().splitlines() or [type(error).__name__])[0]
