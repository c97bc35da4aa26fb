"""Command line: run one job over a store folder.

    python -m storelytics product_statistics_report /data/store --output /data/reports/products
    python -m storelytics lifecycle_replay /data/store --show 20

The result is written as Parquet to ``--output`` (a new folder) or shown.
"""

from __future__ import annotations

import argparse

from storelytics.jobs import accounts, catalog, customers, lifecycle, operations, orders, reports, store_load, streams, web_requests
from storelytics.session import build_session

JOBS = {
    "product_statistics_report": reports.product_statistics_report,
    "category_statistics_report": reports.category_statistics_report,
    "order_facts": reports.order_facts,
    "product_sold": reports.product_sold,
    "product_waiting": reports.product_waiting,
    "category_facts": reports.category_facts,
    "category_sold": reports.category_sold,
    "unsold_categories": reports.unsold_categories,
    "catalog_pairs": reports.catalog_pairs,
    "product_category_lists": reports.product_category_lists,
    "catalog_like_filter": reports.catalog_like_filter,
    "product_search": reports.product_search,
    "search_facets": reports.search_facets,
    "order_history": reports.order_history,
    "delivery_queue": reports.delivery_queue,
    "pickable_orders": reports.pickable_orders,
    "customer_orders": reports.customer_orders,
    "orders_by_completion": reports.orders_by_completion,
    "catalog_line_parse": catalog.catalog_line_parse,
    "catalog_validation": catalog.catalog_validation,
    "first_error_per_group": catalog.first_error_per_group,
    "existing_key_conflicts": catalog.existing_key_conflicts,
    "catalog_import": catalog.catalog_import,
    "catalog_import_products": catalog.catalog_import_products,
    "category_upsert": catalog.category_upsert,
    "order_request_parse": orders.order_request_parse,
    "order_item_validation": orders.order_item_validation,
    "wallet_validation": orders.wallet_validation,
    "reference_resolution": orders.reference_resolution,
    "order_totals": orders.order_totals,
    "order_placement": orders.order_placement,
    "order_placement_no_escrow": orders.order_placement_no_escrow,
    "escrow_open": orders.escrow_open,
    "placed_order_lines": orders.placed_order_lines,
    "lifecycle_state": lifecycle.lifecycle_state,
    "lifecycle_replay": lifecycle.lifecycle_replay,
    "lifecycle_replay_no_escrow": lifecycle.lifecycle_replay_no_escrow,
    "lifecycle_final_state": lifecycle.lifecycle_final_state,
    "payment_apply": lifecycle.payment_apply,
    "pickup_apply": lifecycle.pickup_apply,
    "delivery_apply": lifecycle.delivery_apply,
    "command_outcome_counts": lifecycle.command_outcome_counts,
    "command_authorization": lifecycle.command_authorization,
    "command_log_dedup": lifecycle.command_log_dedup,
    "payout_settlement": lifecycle.payout_settlement,
    "courier_earnings": lifecycle.courier_earnings,
    "wallet_ledger": lifecycle.wallet_ledger,
    "escrow_consistency_check": lifecycle.escrow_consistency_check,
    "orphan_customer_orders": lifecycle.orphan_customer_orders,
    "daily_sales": operations.daily_sales,
    "courier_workload": operations.courier_workload,
    "customer_retention": operations.customer_retention,
    "order_price_audit": operations.order_price_audit,
    "courier_delivery_times": operations.courier_delivery_times,
    "required_field_check": accounts.required_field_check,
    "registration_validation": accounts.registration_validation,
    "account_registration": accounts.account_registration,
    "login_audit": accounts.login_audit,
    "account_deletion": accounts.account_deletion,
    "lifecycle_stream": streams.lifecycle_stream_verdicts,
    "lifecycle_stream_final_state": streams.lifecycle_stream_final_state,
    "live_product_statistics": streams.live_product_statistics,
    "order_placement_stream": streams.order_placement_stream,
    "catalog_upload_stream": streams.catalog_upload_stream,
    "identity_request_stream": streams.identity_request_stream,
    "store_log_load": store_load.store_log_load,
    "command_request_import": web_requests.command_request_import,
    "account_request_import": web_requests.account_request_import,
    "linked_customers": customers.linked_customers,
    "also_bought": customers.also_bought,
    "customer_recommendations": customers.customer_recommendations,
    "customer_segments": customers.customer_segments,
    "daily_order_states": operations.daily_order_states,
    "web_request_replay": web_requests.web_request_replay,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="storelytics", description="Run one store job over a store folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("store_dir", help="folder holding <table>.parquet for every store table and log")
    parser.add_argument("--output", help="new folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.store_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
