"""Process multiple inputs in one Spark job with per-input failure isolation."""

import logging
from collections.abc import Callable, Sequence
from typing import TypeVar
from urllib.parse import unquote

from hailmill.errors import SPARK_ERRORS, summarise_error

log = logging.getLogger(__name__)

Input = TypeVar("Input")


def run_isolating_failures(
    inputs: Sequence[Input],
    process_batch: Callable[[Sequence[Input]], object],
    get_path: Callable[[Input], str],
) -> dict[Input, Exception]:
    """Run ``process_batch`` on all inputs together and return the error for each failed input.

    ``get_path`` returns a path fragment that identifies an input. If an error message contains it,
    that input is marked as failed and the batch is retried without it. Errors that match no input,
    such as a denied write or a cancelled job, would recur on retry and are raised immediately.
    """
    errors = {}
    while remaining := [item for item in inputs if item not in errors]:
        try:
            process_batch(remaining)
            break
        except SPARK_ERRORS as error:
            message = unquote(str(error))
            matched_inputs = [item for item in remaining if get_path(item) in message]
            if not matched_inputs:
                raise
            failed_input = max(matched_inputs, key=lambda item: len(get_path(item)))
            log.warning("%s failed: %s", failed_input, summarise_error(error))
            errors[failed_input] = error
    return errors
