"""Test report-specific business rules on small inputs with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyfold.catalog import discover_queries
from tallyfold.sources.schemas import Labels
from tests.ledgers import at, make_edge_case_tables, make_records, write_ledger
from tests.support import to_multiset, expected

JANUARY, FEBRUARY, MARCH = (at(f"2026-0{month}-01") for month in range(1, 4))


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, transactions=(), options=None, **tables):
        data_dir = write_ledger(
            tmp_path, account_transactions=list(transactions), **tables
        )
        return to_multiset(
            discover_queries()[name].run(spark, data_dir, **(options or {}))
        )

    return run_report


def test_top_customers_use_account_category_and_keep_ties(report):
    transactions = make_records(
        "account_id customer_id amount",
        *[
            ("a", "b", 30),
            ("a", "b", 20),
            ("a", "c", 50),
            ("a", None, 40),
            ("a", "d", 10),
        ],
        *[("b", "a", 1), ("nobody", "a", 999)],
    )
    customers = make_records("id category", ("a", 1), ("b", None))
    actual = report(
        "top_customers_by_category", transactions, {"n": 2}, customers=customers
    )
    assert actual == to_multiset(
        [(1, "b", 50), (1, "c", 50), (1, None, 40), (None, "a", 1)]
    )


def test_subtotals_are_distinguished_from_null_groups(report):
    rows = make_records(
        "account_id created_at amount",
        ("a", "2026-01-09", 1),
        ("a", None, 2),
        (None, None, 4),
    )
    assert report("account_month_subtotals", rows) == to_multiset(
        [
            ("account_month", "a", JANUARY, 1),
            ("account_month", "a", None, 2),
            ("account_month", None, None, 4),
            ("account", "a", None, 3),
            ("account", None, None, 4),
            ("all", None, None, 7),
        ]
    )


def test_overdraft_uses_end_of_day_balance_and_ends_at_zero(report):
    entries = [
        (1, "debit", 5),
        (1, "credit", 5),
        (2, "fee", 3),
        (3, "debit", 4),
        (5, "credit", 7),
    ]
    rows = make_records(
        "account_id created_at type amount",
        *(
            ("a", f"2026-01-0{day}", *fields)
            for day, *fields in [*entries, (6, None, 1)]
        ),
    )
    assert report("overdraft_episodes", rows) == to_multiset(
        [
            ("a", date(2026, 1, 2), date(2026, 1, 5), -7),
            ("a", date(2026, 1, 6), None, -1),
        ]
    )


def test_risk_window_excludes_credit_after_thirty_days(report):
    rows = make_records(
        "account_id created_at type amount",
        ("a", "2026-01-01", "credit", 10),
        ("b", "2026-01-30", "debit", 20),
        ("a", "2026-01-31", "debit", 0),
        ("a", "2026-02-05", "fee", 9),
    )
    accounts = make_records("id company_id", ("a", "c"), ("b", "c"))
    assert report(
        "company_risk_history", rows, accounts=accounts, companies=[{"id": "c"}]
    ) == to_multiset(
        [
            ("c", date(2026, 1, 1), 10, 0, False),
            ("c", date(2026, 1, 30), 10, 20, False),
            ("c", date(2026, 1, 31), 0, 20, True),
        ]
    )


def test_exposure_counts_user_with_two_accounts_once(report):
    actual = report(
        "company_overdue_exposure",
        companies=[{"id": company_id} for company_id in "cde"],
        app_users=[{"id": "u"}],
        accounts=make_records(
            "id company_id user_id balance",
            *[("a1", "c", "u", -1), ("a2", "c", "u", 5)],
            *[("a3", "d", None, -1), ("a4", "e", "u", 0)],
        ),
        invoices=make_records(
            "id user_id status amount created_at",
            ("i1", "u", "pending", 7, "2026-01-01"),
            ("i2", "u", "pending", 8, "2026-02-01"),
            ("i3", "u", "pending", 9, "2026-03-01"),
        ),
    )
    assert actual == to_multiset([("c", 1, 1, 2, 15), ("d", 1, 0, 0, 0)])


def test_quartile_migration_tracks_retained_new_and_churned_customers(report):
    spend_by_date = {
        "2024-06-01": {"a": 1, "b": 2, "c": 3, "d": 4},
        "2025-06-01": {"d": 1, "e": 2, "c": 3},
    }
    rows = [
        (day, *entry)
        for day, amounts in spend_by_date.items()
        for entry in amounts.items()
    ]
    transitions = [(1, 0), (2, 0), (3, 3), (4, 1), (0, 2)]
    actual = report(
        "spend_quartile_migration", make_records("created_at customer_id amount", *rows)
    )
    assert actual == to_multiset((2024, *transition, 1) for transition in transitions)


def test_reconciliation_compares_stored_balance_to_totals_with_and_without_fees(report):
    rows = make_records(
        "account_id type amount",
        ("a", "credit", 10),
        ("a", "debit", 3),
        ("a", "fee", 2),
    )
    accounts = make_records("id balance", ("a", 6), ("unused", None))
    actual = report("account_balance_reconciliation", rows, accounts=accounts)
    assert actual == to_multiset([("a", 6, 7, 5, 1), ("unused", None, 0, 0, None)])


def test_first_and_last_amounts_keep_nulls_and_sort_null_timestamps_last(report):
    rows = [("t2", "a", JANUARY, 2), ("t1", "a", JANUARY, None), ("t0", "a", None, 3)]
    actual = report(
        "account_first_last_amounts",
        make_records("id account_id created_at amount", *rows),
    )
    assert actual == to_multiset((*row, None, 3) for row in rows)


def test_previous_transaction_is_null_for_null_account_id(report):
    later_timestamp = at("2026-01-01T00:00:02")
    rows = [
        ("t1", None, JANUARY, 1),
        ("t2", None, later_timestamp, 2),
        ("t3", "a", JANUARY, 3),
    ]
    last_row = ("t4", "a", later_timestamp, 4)
    transactions = make_records("id account_id created_at amount", *rows, last_row)
    expected_rows = [*((*row, None, None) for row in rows), (*last_row, 3, 2_000_000)]
    assert report("account_previous_transaction", transactions) == to_multiset(
        expected_rows
    )


def test_month_over_month_uses_previous_active_month_per_industry(report):
    actual = report(
        "industry_month_over_month",
        make_records(
            "account_id created_at amount",
            ("a", JANUARY, 3),
            ("b", FEBRUARY, 9),
            ("a", MARCH, 5),
        ),
        accounts=make_records("id company_id", ("a", "c"), ("b", "d")),
        companies=make_records("id industry", ("c", "media"), ("d", None)),
    )
    first_months = [("media", JANUARY, 3, None, None), (None, FEBRUARY, 9, None, None)]
    assert actual == to_multiset(
        [*first_months, ("media", MARCH, 5, 3, Decimal("66.67"))]
    )


def test_validation_counts_duplicates_and_invalid_labels(report):
    rows = make_records(
        "id type amount",
        *[("t1", "credit", 1)] * 3,
        ("t2", "Credit", None),
        ("t3", None, 1),
    )
    actual = report("ledger_table_validation", rows)
    assert {row[1:] for row in actual if row[0] == "account_transactions"} == {
        ("amount", "missing", 1, 5),
        ("created_at", "missing", 5, 5),
        ("id", "repeated", 2, 5),
        ("type", "unlisted", 2, 5),
    }


def test_orphan_references_exclude_null_foreign_keys(report):
    rows = [{"account_id": account_id} for account_id in ("a", "A", "A", None)]
    actual = report("orphan_references", rows, accounts=[{"id": "a", "user_id": "u"}])
    orphans = [
        ("account_transactions", "account_id", "A", 2),
        ("accounts", "user_id", "u", 1),
    ]
    assert actual == to_multiset(orphans)


def test_memo_fields_trim_spaces_keep_tabs_and_count_code_points(report):
    rows = make_records("id memo", ("t1", " 𐌰b\t "), ("t2", None))
    expected_rows = [
        ("t1", "𐌰b\t", 5, " 𐌰b", " 𐌰b\t !"),
        ("t2", None, None, None, None),
    ]
    assert report("memo_text_fields", rows, {"suffix": "!"}) == to_multiset(
        expected_rows
    )


def test_busy_accounts_must_exceed_both_thresholds(report):
    amounts = {"few": [50, 50], "small": [5, 5, None], "both": [5, 6, None]}
    rows = [
        {"account_id": account_id, "amount": amount}
        for account_id in amounts
        for amount in amounts[account_id]
    ]
    actual = report(
        "busy_high_volume_accounts", rows, {"min_count": 2, "min_total": 10}
    )
    assert actual == to_multiset([("both", 3, 11)])


def test_transactions_since_include_start_timestamp_and_require_matching_user(report):
    actual = report(
        "user_transactions_since",
        make_records(
            "account_id created_at amount",
            *[
                ("a", JANUARY, 1),
                ("a", "2025-12-31T23:59:59.999999", 2),
                ("b", MARCH, 3),
            ],
        ),
        accounts=make_records("id user_id number", ("a", "u", 7), ("b", "gone", 8)),
        app_users=[{"id": "u", "name": "U"}],
    )
    assert actual == to_multiset([("U", 7, 1)])


def test_transactions_recorded_after_month_end_cause_restatement(report):
    rows = make_records(
        "created_at recorded_at amount",
        ("2026-01-31", "2026-01-31T23:59:59.999999", 8),
        ("2026-01-31", FEBRUARY, 2),
    )
    assert report("month_restatements", rows) == to_multiset([(JANUARY, 8, 1, 10, 25)])


def test_cohort_retention_counts_each_account_once_per_month(report):
    activity = [
        ("a", JANUARY),
        ("a", MARCH),
        ("a", "2026-03-09"),
        ("b", JANUARY),
        ("c", MARCH),
    ]
    actual = report(
        "account_cohort_retention", make_records("account_id created_at", *activity)
    )
    assert actual == to_multiset(
        [(JANUARY, 0, 2, 2), (JANUARY, 2, 1, 2), (MARCH, 0, 1, 1)]
    )


def test_receivables_exclude_draft_and_cancelled_invoices(report):
    statuses = {"i1": "paid", "i2": None, "i3": "draft", "i4": "cancelled"}
    actual = report(
        "receivables_rollforward",
        invoices=make_records(
            "id status amount created_at",
            *((*entry, 10, JANUARY) for entry in statuses.items()),
        ),
        payments=make_records(
            "id invoice_id amount created_at",
            *[("p1", "i1", 4, MARCH)] * 2,
            ("p2", "i3", 1, MARCH),
        ),
    )
    assert actual == to_multiset([(JANUARY, 0, 20, 0, 20), (MARCH, 20, 0, 4, 16)])


def test_outflows_are_cleared_against_inflows_in_fifo_order(report):
    rows = make_records(
        "id account_id created_at type amount",
        *[("o1", "a", JANUARY, "fee", 7)] * 2,
        *[("i1", "a", FEBRUARY, "credit", 5), ("i2", "a", FEBRUARY, "debit", -2)],
        *[("i3", "a", MARCH, "credit", 9), ("o2", "a", MARCH, None, 4)],
        *[("zero", "a", MARCH, "fee", 0), ("o3", "b", MARCH, "debit", 1)],
    )
    assert report("open_item_clearing", rows) == to_multiset(
        [
            ("a", "i1", "o1", FEBRUARY, JANUARY, 5),
            ("a", "i2", "o1", FEBRUARY, JANUARY, 2),
            ("a", "i3", "o2", MARCH, MARCH, 4),
            ("a", "i3", None, MARCH, None, 5),
            ("b", None, "o3", None, MARCH, 1),
        ]
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_credit_debit_pivot",
        "account_filtered_sums",
        "companies_at_risk",
        "negative_balances",
        "overdrawn_active_accounts",
        "top_accounts_by_balance",
    ],
)
def test_custom_labels_produce_same_results(report, awkward_dir, name):
    label_mapping = {
        "credit": "in",
        "debit": "credit",
        "active": "open",
        "suspended": "active",
    }
    tables = {
        table: [
            row
            | {
                column: label_mapping.get(row[column], row[column])
                for column in row.keys() & {"type", "status"}
            }
            for row in rows
        ]
        for table, rows in make_edge_case_tables().items()
    }
    options = {"labels": Labels(credit="in", debit="credit", active="open")}
    actual = report(name, tables.pop("account_transactions"), options, **tables)
    assert actual == to_multiset(expected(awkward_dir, name))
