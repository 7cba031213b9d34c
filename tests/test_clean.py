import datetime as dt

from metricwatch.operators import clean as CL
from metricwatch.schemas import RAW_SCHEMAS

T = dt.datetime(2024, 3, 4, 10, 30)


def sales(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["invoice_lines"])


def line(inv="536365", sku="85123A", desc="HEART", qty=6, price=2.55, cust="17850.0", country="United Kingdom"):
    return (inv, sku, desc, qty, T, price, cust, country)


def test_junk_rules_and_kept_edge_lines(spark):
    raw = sales(spark, [
        line(qty=0, price=0.0),            # dropped: zero price and quantity
        line(qty=3, price=0.0),            # kept: zero price only
        line(qty=None, price=0.0),         # kept: zero price, unknown quantity
        line(price=None),                  # dropped: missing price
        line(price=-1.0),                  # dropped: negative price
        line(inv="C536379", qty=2),        # kept: cancellation with a positive quantity is a return
        line(inv="c536380", qty=2),        # kept: lower-case c is not a cancellation
        line(sku="\t22423 ", qty=-1),      # kept: tab-padded code, negative quantity is a return
    ])
    clean = {(r.InvoiceNo, r.StockCode, r.Quantity): r for r in CL.clean_sales(raw).collect()}
    assert len(clean) == 5
    assert clean[("C536379", "85123A", 2)].IsReturn is True
    assert clean[("c536380", "85123A", 2)].IsReturn is False
    assert clean[("536365", "22423", -1)].IsReturn is True
    unknown = clean[("536365", "85123A", None)]
    assert unknown.IsReturn is False and unknown.LineRevenueAbs is None and unknown.QuantityAbs is None
    junk = sorted(r.Reason for r in CL.sales_junk_rows(raw).collect())
    assert junk == ["missing_price", "negative_price", "zero_price_and_quantity"]


def test_sales_text_customer_and_calendar(spark):
    raw = sales(spark, [
        line(inv=" 536365 ", desc=None, cust="guest", country=" France "),
        line(desc="  glass star ", cust="12345"),
        line(cust=""),
    ])
    rows = CL.clean_sales(raw).orderBy("Description").collect()
    assert [r.Description for r in rows] == ["GLASS STAR", "HEART", "UNKNOWN"]
    unk = rows[2]
    assert unk.InvoiceNo == "536365" and unk.Country == "France" and unk.CustomerID is None
    assert rows[0].CustomerID == 12345.0 and rows[1].CustomerID is None
    assert rows[0].Date == dt.date(2024, 3, 4) and rows[0].YearWeek == "2024-10" and rows[0].YearMonth == "2024-03"
    assert rows[0].LineRevenue == 6 * 2.55


def test_products_aliases_costs_and_median_lead_time(spark):
    raw = spark.createDataFrame([
        ("85123a ", None, "ACME SUPPLIES", -1.2, 3.0, 10.0, "home decor"),
        ("85123A", "heart", " Acme Supplies Ltd", None, 4.0, None, None),
        ("22423", "star", None, None, None, 20.0, "LIGHTING"),
        ("22424", "star", "Unknown Vendor", 0.0, 2.0, 30.0, "Unknown"),
        ("22425", "x", "Other Co", 1.0, 2.0, 40.0, "Garden"),
    ], RAW_SCHEMAS["products"])
    rows = CL.clean_products(raw).collect()
    assert [r.StockCode for r in rows] == ["85123A", "85123A", "22423", "22424", "22425"]
    assert [r.SupplierClean for r in rows] == ["Acme Supplies Ltd", "Acme Supplies Ltd", "UNKNOWN", "UNKNOWN", "Other Co"]
    assert [r.CategoryClean for r in rows] == ["Home Decor", "Other", "Lighting", "Other", "Garden"]
    assert rows[0].CostPrice == 1.2 and rows[1].CostPrice == 4.0 * 0.55 and rows[2].CostPrice is None
    assert rows[3].CostPrice == 0.0
    # even count of known lead times (10, 20, 30, 40): the median is the mean of the middle two
    assert rows[1].LeadTimeDays == 25.0
    assert rows[0].Description == "UNKNOWN"


def test_inventory_parsing_and_flags(spark):
    raw = spark.createDataFrame([
        (T, "a", "WH-London ", " 42 "), (T, "b", "WH_London", "-3.0"), (T, "c", "Main", "n/a"),
        (T, "d", "Warehouse North", "1,204"), (T, "e", None, ""), (T, "f", "WH-Leeds", None),
    ], RAW_SCHEMAS["stock_snapshots"])
    rows = CL.clean_inventory(raw).orderBy("StockCode").collect()
    assert [r.WarehouseClean for r in rows] == ["WH-London", "WH-London", "WH-London", "WH-North", "UNKNOWN", "WH-Leeds"]
    assert [r.OnHandQty for r in rows] == [42.0, -3.0, None, None, None, None]
    assert [r.IsNegativeStock for r in rows] == [False, True, False, False, False, False]
    assert [r.IsMissingQty for r in rows] == [False, False, True, True, True, True]
    assert rows[0].Warehouse == "WH-London "


def test_sessions_fill_forward_then_backward_in_date_order(spark):
    def d(day):
        return dt.date(2011, 1, day)

    raw = spark.createDataFrame([
        (d(20), None, "10", "PAID", None),
        (d(16), None, "error", "organic", "MOBILE"),
        (d(18), "2225", "x", "Direct", "smart-tv"),
        (d(19), None, None, None, "desktop"),
        (d(17), "n/a", "7", "Paid Search", "Tablet"),
    ], RAW_SCHEMAS["web_sessions"])
    rows = CL.clean_sessions(raw).orderBy("Date").collect()
    # leading gaps take the first value; later gaps the last value before them
    assert [r.Sessions for r in rows] == [2225.0, 2225.0, 2225.0, 2225.0, 2225.0]
    assert [r.UniqueVisitors for r in rows] == [7.0, 7.0, 7.0, 7.0, 10.0]
    assert [r.ChannelClean for r in rows] == ["Organic", "Paid Search", "Direct", "Unknown", "Paid Search"]
    assert [r.DeviceClean for r in rows] == ["Mobile", "Tablet", "Smart-Tv", "Desktop", "Unknown"]


def test_sessions_column_without_values_stays_null(spark):
    raw = spark.createDataFrame([(dt.date(2024, 1, 1), None, "n/a", None, None)], RAW_SCHEMAS["web_sessions"])
    row = CL.clean_sessions(raw).first()
    assert row.Sessions is None and row.UniqueVisitors is None


def test_returns_reason_aliases_are_whole_value(spark):
    raw = spark.createDataFrame([
        (T, " 85123a", "damaged", 3.0), (T, "x", "DAMAGED", None), (T, "y", " Damaged", -1.0),
        (T, "z", "WRONG ITEM", 0.0), (T, "w", None, 2.5),
    ], RAW_SCHEMAS["return_lines"])
    rows = CL.clean_returns(raw).collect()
    assert [r.ReturnReasonClean for r in rows] == ["Damaged", "DAMAGED", " Damaged", "Wrong Item", "Unspecified"]
    assert rows[0].StockCode == "85123A" and rows[0].Date == dt.date(2024, 3, 4)
    assert [r.RefundAmount for r in rows] == [3.0, None, -1.0, 0.0, 2.5]
