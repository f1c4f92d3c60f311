"""Test reports on a small ledger with hand-computed results. The 30-day cutoff is 2026-03-01."""

from datetime import date
from decimal import Decimal

import pytest

from tallyfold.catalog import discover_queries
from tests.ledgers import at, make_records, write_ledger
from tests.support import to_multiset, listed, get_physical_plan, settings

JANUARY, FEBRUARY, MARCH, APRIL = (at(f"2026-0{month}-01") for month in range(1, 5))


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_ledger(
        tmp_path_factory.mktemp("by_hand"),
        companies=[{"id": f"c{n}", "name": f"c{n}"} for n in range(1, 6)],
        accounts=make_records(
            "id company_id user_id name status balance",
            ("a1", "c1", "u1", "Main", "active", 10),
            ("a2", "c2", "u1", "Main", "active", -5),
            ("a3", "c3", "u2", "Ops", "suspended", -1),
            ("a4", "c4", None, "Card", "active", 0),
            ("a5", "c1", "u2", "Empty", "active", 0),
        ),
        account_transactions=make_records(
            "id account_id type amount created_at",
            ("t1", "a1", "credit", 150, "2026-01-10"),
            ("t2", "a1", "credit", 50, "2026-03-01"),
            ("t3", "a1", "debit", 100, "2026-03-05"),
            ("t4", "a2", "credit", 100, "2026-01-15"),
            ("t5", "a2", "fee", 130, "2026-01-15"),
            ("t6", "a3", "debit", 20, "2026-03-10T09:00"),
            ("t7", "a3", "debit", 20, "2026-03-10T17:00"),
            ("t8", "a4", "debit", 5, "2026-04-02"),
            ("t9", "zz", "credit", 10, "2026-03-20"),
        ),
        # The user and email address are synthetic.
        app_users=[{"id": "u1", "name": "Ana", "email": "ana@example.test"}],
        invoices=make_records(
            "id user_id status amount created_at",
            ("i1", "u1", "pending", 40, "2026-01-05"),
            ("i2", "u1", "pending", 60, "2026-02-28"),
            ("i3", "u1", "pending", 99, "2026-03-01"),
            ("i4", "u1", "paid", 70, "2026-01-01"),
        ),
        payments=make_records(
            "id invoice_id amount created_at",
            ("p1", "i1", 40, "2026-02-01"),
            ("p1", "i1", 40, "2026-02-01"),
            ("p2", "i4", 70, "2026-01-01"),
            ("p3", "i4", -30, "2026-01-09"),
            ("p4", "i2", 60, "2026-03-02"),
            ("p5", "i2", -10, "2026-03-02"),
        ),
    )
    return lambda name, **options: discover_queries()[name].run(
        spark, data_dir, **options
    )


def test_top_accounts_ignore_fees_and_keep_ties(report):
    expected = [("Main", 200, 100, 100, 3), ("Main", 100, 0, 100, 2)]
    assert to_multiset(report("top_accounts_by_balance", n=1)) == to_multiset(expected)


def test_negative_balances_subtract_fees(report):
    assert to_multiset(report("negative_balances")) == to_multiset(
        [("a2", -30), ("a3", -40), ("a4", -5)]
    )
    assert listed(report("overdrawn_active_accounts")) == [("Main", -30), ("Card", -5)]


def test_missing_credits_are_zero_in_pivot_and_null_in_filtered_sums(report):
    assert ("a3", 0, 40, -40) in to_multiset(report("account_credit_debit_pivot"))
    assert ("a3", None, 40) in to_multiset(report("account_filtered_sums"))


def test_debit_to_credit_risk_threshold_is_exclusive(report):
    expected = [
        ("c2", None, 1, 0, 0, "negative_balance"),
        ("c3", None, 1, 0, 40, "both"),
        ("c4", None, 0, 0, 5, "high_debits"),
    ]
    assert to_multiset(report("companies_at_risk")) == to_multiset(expected)
    expected_at_lower_ratio = [*expected, ("c1", None, 0, 50, 100, "high_debits")]
    assert to_multiset(report("companies_at_risk", ratio=1.99)) == to_multiset(
        expected_at_lower_ratio
    )


def test_overdue_invoices_filter_by_status_and_exclusive_cutoff(report):
    expected_row = ("Ana", "ana@example.test", 2, 100, at("2026-01-05"))
    assert listed(report("overdue_invoices")) == [expected_row]


def test_settlement_deduplicates_payments_and_subtracts_refunds(report):
    assert sorted(listed(report("invoice_settlement"))) == [
        ("i1", 1, 40, 0, FEBRUARY, True),
        ("i2", 2, 50, 10, None, False),
        ("i3", 0, 0, 99, None, False),
        ("i4", 2, 40, 30, JANUARY, True),
    ]


def test_aging_bucket_includes_upper_bound(report):
    assert listed(report("receivables_aging")) == [("u1", 2, 99, 10, 0, 0)]


def test_detects_duplicate_transactions(report):
    assert listed(report("duplicate_transactions")) == [
        ("a3", 20, date(2026, 3, 10), 2)
    ]


def test_month_over_month_compares_with_previous_non_empty_month(report):
    assert listed(report("month_over_month")) == [
        (JANUARY, 380, None, None),
        (MARCH, 200, 380, Decimal("-47.37")),
        (APRIL, 5, 200, Decimal("-97.50")),
    ]


def test_statements_carry_balance_forward_through_inactive_month(report):
    statements_df = report("monthly_account_statements").filter("account_id = 'a1'")
    assert sorted(listed(statements_df.drop("account_id"))) == [
        (JANUARY, 0, 150, 0, 150, 1),
        (FEBRUARY, 150, 0, 0, 150, 0),
        (MARCH, 150, 50, 100, 100, 2),
    ]


def test_inactive_accounts_depend_on_as_of_time(report):
    expected = [("a2", "Main", at("2026-01-15")), ("a5", "Empty", None)]
    assert to_multiset(report("inactive_accounts")) == to_multiset(expected)
    assert to_multiset(
        report("inactive_accounts", as_of=at("2026-02-14"))
    ) == to_multiset(expected[1:])


def test_transaction_counts_combine_accounts_with_same_name(report):
    counts = dict(listed(report("transaction_counts_by_account_name")))
    assert counts == {"Main": 5, "Ops": 2, "Card": 1, "Empty": 0}


def test_earlier_transactions_exclude_equal_timestamps(report):
    counts_df = report("earlier_transactions_summary").select("id", "earlier_count")
    assert dict(listed(counts_df)) == {"t2": 1, "t3": 2, "t7": 1}


def test_shared_account_holders_link_companies_transitively(report):
    linked = [(company, "c1", 3, 2) for company in ("c1", "c2", "c3")]
    isolated = [("c4", "c4", 1, 0), ("c5", "c5", 1, 0)]
    assert to_multiset(report("linked_company_groups")) == to_multiset(
        linked + isolated
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "account_history",
            "EqualTo(account_id,ABC), GreaterThan(created_at,2026-01-01T00:00)",
        ),
        (
            "overdue_invoices",
            "EqualTo(status,pending), LessThan(created_at,2026-03-01T00:00)",
        ),
        ("companies_at_risk", "GreaterThanOrEqual(created_at,2026-03-01T00:00)"),
        (
            "negative_balances",
            "struct<account_id:string,amount:decimal(18,2),type:string>",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, report, name, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in get_physical_plan(report(name))
