"""File access within tasks to the stores that Spark reads and writes.

Spark reaches a store by its Hadoop address and settings (``s3a://``,
``fs.s3a.*``).  Tasks that handle single files use Arrow's file systems, which know
other addresses and no Hadoop settings; here one is made from the other.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# These functions travel with the tasks that call them: executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

S3A = "fs.s3a."


def s3_options(bucket: str, setting: Callable[[str], str | None]) -> dict:
    """Arguments of Arrow's S3 file system from Hadoop's settings; those of the bucket come first."""

    def find(name: str) -> str | None:
        return setting(f"fs.s3a.bucket.{bucket}.{name}") or setting(f"fs.s3a.{name}")

    endpoint, secure = find("endpoint"), (find("connection.ssl.enabled") or "true").lower() == "true"
    found = {
        "access_key": find("access.key"),
        "secret_key": find("secret.key"),
        "session_token": find("session.token"),
        "endpoint_override": re.sub(r"^https?://", "", endpoint).rstrip("/") if endpoint else None,
        "region": find("endpoint.region"),
        "scheme": "http" if (endpoint or "").startswith("http://") or not secure else None,
    }
    if endpoint and (find("path.style.access") or "false").lower() != "true":
        found["force_virtual_addressing"] = True
    return {k: v for k, v in found.items() if v}


def store_settings(spark: SparkSession) -> dict[str, str]:
    """The session's settings of object stores, for :func:`resolve` within tasks."""
    found = spark.sparkContext._jsc.hadoopConfiguration().getPropsWithPrefix(S3A)
    return {S3A + k: found[k] for k in found}


def resolve(address: str, settings: dict[str, str]) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system that holds ``address``, and the path within it."""
    scheme, _, rest = address.partition("://")
    if scheme in ("s3", "s3a", "s3n") and rest:
        options = s3_options(rest.partition("/")[0], settings.get)
        options.setdefault("region", "us-east-1")  # without one, Arrow would ask the store for it
        return pyarrow.fs.S3FileSystem(**options), rest.rstrip("/")
    # Hadoop writes local addresses with one slash
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", address))


def file_system(spark: SparkSession, address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """As :func:`resolve`, with the session's settings; the file system can travel with a task."""
    return resolve(address, store_settings(spark))
