"""Expose the shared fixtures to the tests in this directory."""

from tests.fixtures import (
    awkward_dir,
    empty_dir,
    medium_dir,
    new_session,
    side_by_side,
    small_dir,
    spark,
)

__all__ = [
    "awkward_dir",
    "empty_dir",
    "medium_dir",
    "new_session",
    "side_by_side",
    "small_dir",
    "spark",
]
