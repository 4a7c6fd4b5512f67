"""Cents rounding and the ledger total and balance against exact Python decimals."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from gavel.functions.columns import cents

amounts = st.decimals(min_value=Decimal("-99999999.9999"), max_value=Decimal("99999999.9999"), places=4)


@settings(max_examples=25, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=40))
def test_cents_is_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(16,4)")
    got = [r[0] for r in df.select(cents("x")).collect()]
    assert got == [v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]


def _cents(v):
    return None if v is None else v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(maybe(amounts), maybe(amounts), maybe(amounts), maybe(amounts), maybe(amounts), maybe(amounts),
                  st.sampled_from([0, 1, None])),
        min_size=1,
        max_size=25,
    ),
    st.decimals(min_value=Decimal("0"), max_value=Decimal("9.99"), places=2),
)
def test_ledger_total_and_balance(spark, invoices, rate):
    from datetime import datetime

    from gavel.operators import billing
    from tests.frames import bundle

    rows = [
        {"id": i, "invoice_no": i, "account_id": 1, "bidder_id": 7, "invoice_status_id": 1, "bid_total": b,
         "buyers_premium": p, "tax": x, "shipping_fees": s, "extra_charges": e, "total_payment": pay,
         "cash_discount": flag, "created_on": datetime(2024, 1, 1)}
        for i, (b, p, x, s, e, pay, flag) in enumerate(invoices)
    ]
    t = bundle(
        spark,
        invoice=rows,
        # A made-up active account and bidder for the generated invoices.
        account=[{"id": 1, "active": 1, "is_main": 1, "created_on": datetime(2020, 1, 1)}],
        users=[{"id": 7, "account_id": 1, "username": "u", "user_status_id": 1, "created_on": datetime(2020, 1, 1)}],
        auction_parameters=[{"account_id": 1, "cash_discount": rate}],
    )
    got = {r.invoice_id: (r.total, r.balance) for r in billing.invoice_ledger(t).collect()}
    for i, (b, p, x, s, e, pay, flag) in enumerate(invoices):
        b, p, x = _cents(b), _cents(p), _cents(x)
        s, e, pay = _cents(s or Decimal(0)), _cents(e or Decimal(0)), _cents(pay or Decimal(0))
        if flag == 1:
            discount = None if b is None or p is None else (b + p) * rate * Decimal("0.01")
        else:
            discount = Decimal(0)
        if None in (b, p, x, discount):
            total = None
        else:
            total = _cents(b + p + x + s + e - discount)
        balance = None if total is None else total - pay
        assert got[i] == (total, balance)
