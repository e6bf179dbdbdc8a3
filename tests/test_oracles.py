"""Every job that has a SQL statement beside it must return the same rows as that statement
run in DuckDB over the same tables (at sf0.01 and on the small table copy with odd rows)."""

import importlib
import pkgutil

import pytest

import orchard.plans
from tests.oracle import assert_same


def _cases():
    out = []
    for m in pkgutil.iter_modules(orchard.plans.__path__):
        mod = importlib.import_module(f"orchard.plans.{m.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(mod, attr[:-4].lower(), id=f"{m.name}.{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("mod,name", _cases())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, mod, name, scale):
    from tests.oracle import data_dir

    base = data_dir(scale)
    assert_same(getattr(mod, name)(spark, base), getattr(mod, name.upper() + "_SQL"), base)
