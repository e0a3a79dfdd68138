"""End-to-end jobs: each reads the tables under a data folder and returns a DataFrame.

Every job function takes ``(spark, root)``, where ``root`` is the folder holding the
``<table>.parquet`` inputs. Jobs that bill a single run use ``DEFAULT_RUN`` (MVR orders
of January 2023, ingested through the March 31 cycle close, threshold 50); the
operators they call take any run.

Some jobs have a reference query in DuckDB SQL beside them (``<name>.sql`` in this
folder) that states the same result over the same tables; ``reference_sql`` loads it.
"""

from __future__ import annotations

import os
import re

from .. import constants

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The job's reference query. Names in braces are those of ``constants``, such as ``{SAVE_ROUTE}``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return re.sub(r"\{([A-Z]+(?:_[A-Z]+)+)\}", lambda m: getattr(constants, m[1]), fh.read())


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
