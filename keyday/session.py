"""Making the package importable on the executors' Python workers.

Grouped pandas steps run this package's numpy code on executors. On a cluster the package is
shipped with ``spark-submit --py-files keyday.zip``. A local session (tests, notebooks) gets it
from ``ship``, which zips the installed package once per SparkContext and adds it with
``addPyFile``, so the Python workers import it whatever their working directory.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def _package_zip() -> str:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="keyday-pyfiles-"), "keyday.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    return target


def ship(spark: SparkSession) -> None:
    """Add this package to a local SparkContext's Python files, once per context."""
    sc = spark.sparkContext
    ident = id(sc._jsc) if getattr(sc, "_jsc", None) is not None else id(sc)
    if ident in _SHIPPED or not sc.master.startswith("local"):
        return
    sc.addPyFile(_package_zip())
    _SHIPPED.add(ident)
