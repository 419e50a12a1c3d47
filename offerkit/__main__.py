"""Command-line launcher for the offer refresh.

    spark-submit --py-files offerkit.zip -m offerkit refresh \\
        --transactions /data/card_txns.parquet --catalog /data/merchant_categories.parquet \\
        --requests /data/offer_requests.parquet --offers-store /shared/offers \\
        --run-id 2025-04-30

``--transactions`` may also be a folder of raw feed files with ``--layout wide``
or ``--layout compact``; rejected lines then go to ``<run folder>/staged_lines/<attempt>/status=rejected``.
A new store is seeded from ``--seed-offers`` (a Parquet table) on first use.
``--customers 12 57`` names the customers instead of ``--requests``, and
``--catalog-layout text`` reads the catalog from ``id,label`` lines. To go on with
a run that stopped, repeat the command with the ``--run-folder`` of the first call.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from offerkit.config import DEFAULT_CONFIG, OfferConfig
from offerkit.plans.refresh import refresh_from_files, refresh_offers_run
from offerkit.session import new_work_dir, shared_dir
from offerkit.sinks.offers import OffersStore
from offerkit.sources.catalog import read_catalog, read_catalog_text


def _arguments(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="offerkit")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="refresh the requested customers' offers")
    refresh.add_argument("--transactions", required=True)
    refresh.add_argument("--layout", choices=["table", "wide", "compact"], default="table")
    refresh.add_argument("--catalog", required=True)
    refresh.add_argument("--catalog-layout", choices=["table", "text"], default="table")
    wanted = refresh.add_mutually_exclusive_group(required=True)
    wanted.add_argument("--requests")
    wanted.add_argument("--customers", type=int, nargs="+")
    refresh.add_argument("--run-folder")
    refresh.add_argument("--offers-store", required=True)
    refresh.add_argument("--seed-offers")
    refresh.add_argument("--run-id")
    refresh.add_argument("--k", type=int, default=DEFAULT_CONFIG.k)
    refresh.add_argument("--exclude-purchased", action="store_true")
    refresh.add_argument("--user-blocks", type=int, default=DEFAULT_CONFIG.num_user_blocks)
    refresh.add_argument("--item-blocks", type=int, default=DEFAULT_CONFIG.num_item_blocks)
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = _arguments(argv)
    spark = SparkSession.builder.appName("offerkit-refresh").getOrCreate()
    shared_dir(spark)
    config = OfferConfig(
        k=args.k,
        exclude_purchased=args.exclude_purchased,
        num_user_blocks=args.user_blocks,
        num_item_blocks=args.item_blocks,
    )
    run_dir = args.run_folder or new_work_dir(spark, "refresh")
    print(json.dumps({"run_folder": run_dir}), flush=True)
    store = OffersStore(spark, args.offers_store)
    seed = spark.read.parquet(args.seed_offers) if args.seed_offers else None
    if args.customers:
        requests = spark.createDataFrame([(c,) for c in args.customers], "user_id BIGINT")
    else:
        requests = spark.read.parquet(args.requests).select(F.col("user_id").cast("bigint"))
    catalog = (read_catalog_text if args.catalog_layout == "text" else read_catalog)(spark, args.catalog)
    rest = (catalog, requests, store, run_dir, config, args.run_id, seed)
    if args.layout == "table":
        published = refresh_offers_run(spark.read.parquet(args.transactions), *rest)
    else:
        published = refresh_from_files(spark, args.transactions, args.layout, *rest)
    print(json.dumps({"run_folder": run_dir, "offers_rows": published.count(), "snapshot": store.snapshots.latest()}))


if __name__ == "__main__":
    main()
