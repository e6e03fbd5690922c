"""Job names and the functions that run them, for the command line and tests."""

from __future__ import annotations

from kedai.plans import baselines, grab_reports, outputs, shopee_reports
from kedai.plans import gofood_reports as _g
from kedai.plans import page_jobs as _p
from kedai.plans import roster_reports as _r
from kedai.plans import warehouse_jobs as _w

JOBS = {
    "harmonize_grab": baselines.harmonize_grab,
    "grab_baseline": baselines.grab_baseline,
    "dedupe_transactions": grab_reports.dedupe_transactions,
    "valid_orders": grab_reports.valid_orders,
    "value_counts": grab_reports.value_counts,
    "category_status_crosstab": grab_reports.category_status_crosstab,
    "duplicate_orders": grab_reports.duplicate_orders,
    "zero_sales_anomalies": grab_reports.zero_sales_anomalies,
    "reconcile_sales": grab_reports.reconcile_sales,
    "adjustment_audit": grab_reports.adjustment_audit,
    "grab_range_master": grab_reports.grab_range_master,
    "master_stats": grab_reports.master_stats,
    "latest_export": grab_reports.latest_export,
    "monthly_summary": grab_reports.monthly_summary,
    "account_wide": grab_reports.account_wide,
    "scan_report_folder": grab_reports.scan_report_folder,
    "scan_csv_exports": grab_reports.scan_csv_exports,
    "parse_export_times": grab_reports.parse_export_times,
    "add_calendar": grab_reports.add_calendar,
    "brand_grab_master": grab_reports.brand_grab_master,
    "publish_grab_sheet": grab_reports.publish_grab_sheet,
}

JOBS.update({
    "clean_money": shopee_reports.clean_money,
    "clean_order_ids": shopee_reports.clean_order_ids,
    "parse_indonesian_times": shopee_reports.parse_indonesian_times,
    "shopee_net_sales": shopee_reports.shopee_net_sales,
    "shopee_order_metrics": shopee_reports.shopee_order_metrics,
    "attribute_files": shopee_reports.attribute_files,
    "shopee_merged_master": shopee_reports.shopee_merged_master,
    "shopee_baseline": shopee_reports.shopee_baseline,
    "format_rupiah": shopee_reports.format_rupiah,
    "new_order_ids": shopee_reports.new_order_ids,
})

JOBS.update({
    "live_roster": _r.live_roster,
    "filter_by_names": _r.filter_by_names,
    "eligible_portals": _r.eligible_portals,
    "preferred_account": _r.preferred_account,
    "outlets_by_account": _r.outlets_by_account,
    "list_outlets": _r.list_outlets,
    "union_outlet_lists": _r.union_outlet_lists,
    "normalize_keys": _r.normalize_keys,
    "normalize_contacts": _r.normalize_contacts,
    "add_partition_label": _r.add_partition_label,
    "resolve_outlet_merchants": _r.resolve_outlet_merchants,
    "lookup_owner": _r.lookup_owner,
    "scan_ragged_csv": _r.scan_ragged_csv,
    "merchants_for_manager": _r.merchants_for_manager,
    "assign_staff": _r.assign_staff,
    "pending_work": _r.pending_work,
    "add_report_window": _r.add_report_window,
    "normalize_dates": _r.normalize_dates,
    "clean_money_variants": _r.clean_money_variants,
})

JOBS.update({
    "daily_bookings": _g.daily_bookings,
    "daily_cancellations": _g.daily_cancellations,
    "period_comparison": _g.period_comparison,
    "flatten_histograms": _g.flatten_histograms,
    "period_metrics": _g.period_metrics,
    "spread_total": _g.spread_total,
    "store_totals": _g.store_totals,
    "monthly_metrics": _g.monthly_metrics,
    "gofood_daily_master": _g.gofood_daily_master,
    "gofood_calendar_baseline": _g.gofood_calendar_baseline,
    "store_daily_operations": _g.store_daily_operations,
})

JOBS.update({
    "stage_grab_orders": _w.stage_grab_orders,
    "stage_shopee_orders": _w.stage_shopee_orders,
    "sync_merchant_dim": _w.sync_merchant_dim,
    "enrich_with_merchant": _w.enrich_with_merchant,
    "grab_fact_rows": _w.grab_fact_rows,
    "refresh_warehouse": _w.refresh_warehouse,
    "fee_ratios": _w.fee_ratios,
    "upsert_fact_replay": _w.upsert_fact_replay,
    "cross_platform_monthly_sales": _w.cross_platform_monthly_sales,
})

JOBS.update({
    "combine_baselines": baselines.combine_baselines,
    "platform_summary": baselines.platform_summary,
    "recompute_averages": baselines.recompute_averages,
    "outlet_scorecard": baselines.outlet_scorecard,
    "baseline_report": baselines.baseline_report,
})

JOBS.update({
    "flatten_grab_json": _p.flatten_grab_json,
    "flatten_merchant_listings": _p.flatten_merchant_listings,
    "flatten_report_listings": _p.flatten_report_listings,
})

JOBS.update({
    "wallet_master": _r.wallet_master,
})

JOBS.update({
    "fan_out_accounts": _r.fan_out_accounts,
    "store_directory": _r.store_directory,
    "match_contacts": _r.match_contacts,
    "expand_account_stores": _r.expand_account_stores,
    "update_baseline_rows": _r.update_baseline_rows,
})

JOBS.update({
    "duplicate_orders_preview": grab_reports.duplicate_orders_preview,
    "date_rejects": _r.date_rejects,
    "grab_staging_rejects": _w.grab_staging_rejects,
    "unmatched_baseline_accounts": _r.unmatched_baseline_accounts,
    "grab_sheet": grab_reports.grab_sheet,
    "combined_sheet": baselines.combined_sheet,
})

JOBS.update({
    "grab_baseline_sheet": baselines.grab_baseline_sheet,
})

JOBS.update({
    "publish_shopee_sheet": shopee_reports.publish_shopee_sheet,
    "merchant_reports": outputs.merchant_reports,
    "order_revisions": grab_reports.order_revisions,
    "account_wide_sheet": grab_reports.account_wide_sheet,
    "outlet_statement": _w.outlet_statement,
    "roster_gaps": _r.roster_gaps,
})
