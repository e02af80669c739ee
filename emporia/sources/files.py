"""File-system access for paths that Spark also reads (local paths or ``pyarrow.fs`` URIs)."""

from __future__ import annotations

from pyarrow import fs as pafs


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``uri`` and the path within it; ``file:`` prefixes and plain paths are local."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri.rstrip("/") or "/"
    if uri.startswith(("s3a://", "s3n://")):  # Spark's names for the scheme
        uri = "s3://" + uri.split("://", 1)[1]
    return pafs.FileSystem.from_uri(uri)
