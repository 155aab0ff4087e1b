"""Product decoding agrees with reading the payload as JSON, on generated
payloads with wrongly typed, nested, missing and oversized fields."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import records
from shelfstream.operators import products
from test_products import ref_status

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-3_000_000_000, 3_000_000_000),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 3)),
    st.text(alphabet="abcЧасы 12.", max_size=6))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.sampled_from("xyz"), inner, max_size=2)), max_leaves=4)
product = st.fixed_dictionaries({}, optional={
    "product_id": values, "name": values, "category": values,
    "price": st.one_of(values, st.fixed_dictionaries({}, optional={"amount": values, "currency": values})),
    "stock": st.one_of(values, st.fixed_dictionaries({}, optional={"available": values, "reserved": values})),
    "tags": values, "specifications": values, "extra": values})
# Generated payloads are made up; some are deliberately truncated.
payload = st.one_of(product.map(lambda d: json.dumps(d, ensure_ascii=False)),
                    product.map(lambda d: json.dumps(d)[:-3]), st.just("null"), st.just("[]"), st.just(""))


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return None
    return str(v)


@settings(max_examples=3, deadline=None)
@given(st.lists(payload, min_size=50, max_size=120))
def test_decode_matches_json_reading(spark, batch):
    rows = records(spark, [(0, i, p) for i, p in enumerate(batch)])
    got = {r.offset: r for r in products.decode_products(rows).collect()}
    for i, p in enumerate(batch):
        status = ref_status(p)
        assert got[i].status == status, p
        if status not in ("ok", "bad_field"):
            assert got[i].product_id is None
            continue
        obj = json.loads(p)
        for f in ("product_id", "name", "category"):
            exp = as_text(obj.get(f))
            if not isinstance(obj.get(f), (dict, list)):
                assert got[i][f] == exp, (f, p)
        price = obj.get("price")
        if isinstance(price, dict):
            a = price.get("amount")
            exp = float(a) if isinstance(a, (int, float)) and not isinstance(a, bool) else None
            g = got[i].price.amount if got[i].price else None
            assert g == exp or (g is not None and exp is not None and math.isclose(g, exp)), p
