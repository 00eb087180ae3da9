"""Jobs of the engine, one module per stage of the customer-analytics flow.

Some jobs ship an SQL text (``<name>.sql`` beside the module) that states the
same result in plain SQL over the raw tables; the tests run it in DuckDB and
compare it with the Spark job. A text may embed another one as ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL text that states what job ``name`` returns, includes expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)
