"""Versioned paths that replace a folder without deleting it: ``<path>``, ``<path>.v2``, ``<path>.v3`` and so on.

A new version becomes current once it has a ``_SUCCESS`` marker, so a failed write leaves the previous one current.
"""

import re

from pyspark.sql import SparkSession

from brinelab.cluster import glob


def _list_version_numbers(
    spark: SparkSession, path: str, suffix: str = ""
) -> list[int]:
    matches = (
        re.search(rf"\.v(\d+){suffix}$", candidate)
        for candidate in glob(spark, f"{path}.v[0-9]*{suffix}")
    )
    return [int(match[1]) for match in matches if match]


def current_version(spark: SparkSession, path: str) -> str:
    """Return the latest committed ``<path>.v<n>``, or ``path`` itself if there is none."""
    versions = _list_version_numbers(spark, path, "/_SUCCESS")
    return f"{path}.v{max(versions)}" if versions else path


def next_version(spark: SparkSession, path: str) -> str:
    """Return the path for the next write, superseding all existing versions, committed or not."""
    versions = _list_version_numbers(spark, path)
    return (
        f"{path}.v{max(versions, default=1) + 1}"
        if versions or glob(spark, path)
        else path
    )
