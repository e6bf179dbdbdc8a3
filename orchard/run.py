"""Run one job over a folder of tables and write its result.

    python -m orchard.run <domain>.<job> <tables folder> <output path> [--partition-by col]

``<domain>`` is a module of ``orchard.plans`` (shopping, ads, movies, catalogue, baskets, cards,
news, series, applog, profiles, streams) and ``<job>`` one of its jobs, e.g.
``movies.item_cf_recommend``. With ``--partition-by day`` the output is a partitioned table
whose rerun replaces only the partitions present in the new result.
"""

from __future__ import annotations

import argparse
import importlib

from orchard.session import build_session
from orchard.sources.writers import write_partitioned, write_table


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job")
    ap.add_argument("tables")
    ap.add_argument("output")
    ap.add_argument("--partition-by", default=None)
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    domain, name = args.job.split(".", 1)
    fn = getattr(importlib.import_module(f"orchard.plans.{domain}"), name)
    spark = build_session(args.master or "local[*]")
    df = fn(spark, args.tables)
    if args.partition_by:
        write_partitioned(df, args.output, args.partition_by)
    else:
        write_table(df, args.output)


if __name__ == "__main__":
    main()
