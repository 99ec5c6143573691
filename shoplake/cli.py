"""Command-line entry points for scheduled runs.

    python -m shoplake.cli land      --exports DIR --lake DIR
    python -m shoplake.cli warehouse --dumps DIR --target DIR [--keyed]
    python -m shoplake.cli warehouse --lake DIR --target DIR [--keyed]
    python -m shoplake.cli refresh   --exports DIR --lake DIR --target DIR [--database NAME]
    python -m shoplake.cli refresh   --exports DIR --dumps DIR --lake DIR --target DIR

``--exports`` and ``--dumps`` name folders holding ``kv_exports.parquet`` and
``result_dumps.parquet``. A ``--target`` is a folder or a JDBC URL.
``refresh`` without ``--dumps`` builds the warehouse from the lake that it lands, with keys,
and can be repeated: it leaves lasting tables and views, and changes nothing the second
time. With ``--dumps`` every run appends. Each command prints one JSON status line per object and
exits with status 1 when any object failed.
"""

from __future__ import annotations

import argparse
import json
import sys

from . import schemas
from .plans import landing, refresh, warehouse
from .session import build_session
from .sources.catalog import DATABASE
from .sources.tables import read_table
from .sources.warehouse import WarehouseTarget


def _target(place: str) -> WarehouseTarget:
    return WarehouseTarget(url=place) if place.startswith("jdbc:") else WarehouseTarget(root=place)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake")
    sub = parser.add_subparsers(dest="command", required=True)
    p_land = sub.add_parser("land")
    p_land.add_argument("--exports", required=True)
    p_land.add_argument("--lake", required=True)
    p_wh = sub.add_parser("warehouse")
    source = p_wh.add_mutually_exclusive_group(required=True)
    source.add_argument("--dumps")
    source.add_argument("--lake", help="folder of the typed lake tables as Parquet")
    p_wh.add_argument("--target", required=True)
    p_wh.add_argument("--keyed", action="store_true")
    p_all = sub.add_parser("refresh")
    for flag in ("--exports", "--lake", "--target"):
        p_all.add_argument(flag, required=True)
    p_all.add_argument("--dumps")
    p_all.add_argument("--database", default=DATABASE)
    args = parser.parse_args(argv)

    spark = build_session("shoplake-" + args.command)
    failed = False
    if args.command == "land":
        exports = read_table(spark, args.exports, "kv_exports")
        for s in landing.land_all_tables(exports, args.lake, partition_first=True):
            print(json.dumps(s.__dict__))
            failed |= s.status == "failed"
    elif args.command == "warehouse":
        keys = schemas.WAREHOUSE_KEYS if args.keyed else None
        target = _target(args.target)
        if args.lake:
            statuses = warehouse.build_warehouse_from_lake(spark, warehouse.open_lake(spark, args.lake), target, keys)
        else:
            dumps = read_table(spark, args.dumps, "result_dumps")
            statuses = warehouse.build_warehouse(spark, dumps, target, keys, partition_first=True)
        for s in statuses:
            print(json.dumps(s.__dict__))
            failed |= s.status == "failed"
    else:
        exports, target = read_table(spark, args.exports, "kv_exports"), _target(args.target)
        if args.dumps:
            dumps = read_table(spark, args.dumps, "result_dumps")
            rows = refresh.refresh(spark, exports, dumps, args.lake, target, partition_first=True)
        else:
            rows = refresh.repeatable_refresh(spark, exports, args.lake, target, args.database, partition_first=True)
        for stage, name, status, n in rows:
            print(json.dumps({"stage": stage, "object": name, "status": status, "rows": n}))
            failed |= status == "failed"
    spark.stop()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
