"""Which of many folders exist, answered with one Spark file listing.

The folders are joined into one brace glob (``root/{a/b,c/d}``) and listed once; files found
under a folder show that it exists.  A glob that matches nothing makes Spark raise, which
means none exist.  Commas inside names are escaped for the glob; spec values can hold no
other glob character.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def _uri_path(uri: str) -> str:
    from urllib.parse import unquote, urlparse

    path = unquote(urlparse(uri).path) if "://" in uri or uri.startswith("file:") else uri
    return re.sub("/+", "/", path)  # as in the paths that Spark lists


def folders_with_files(spark: SparkSession, root: str, folders: Iterable[str]) -> set[str]:
    """The relative ``folders`` under ``root`` that hold at least one (non-hidden) file."""
    folders = list(dict.fromkeys(folders))
    if not folders:
        return set()
    base = root.rstrip("/")
    pattern = base + "/{" + ",".join(f.replace(",", "\\,") for f in folders) + "}"
    try:
        files = spark.read.format("text").load(pattern).inputFiles()
    except AnalysisException:
        return set()
    base_path = _uri_path(base if base.startswith("/") or "://" in base else base)
    found = set()
    for f in files:
        path = _uri_path(f)
        rel = path[len(base_path):].lstrip("/") if path.startswith(base_path) else None
        if rel is None:
            idx = path.find(base_path)
            rel = path[idx + len(base_path):].lstrip("/") if idx >= 0 else ""
        found.add(rel.rsplit("/", 1)[0])
    return {f for f in folders if f in found}
