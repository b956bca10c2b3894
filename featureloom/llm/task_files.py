"""Access to shared storage from executor tasks."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Spark URI, mapping the s3a and s3n schemes to s3."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
