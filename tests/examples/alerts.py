"""Test cases for alert views and rule-tuning reports."""

from tests.examples import Example, parse_tables

# A is overdue on 28 and 29 April. B bills again after 91 days with a duplicated prepaid invoice.
APRIL_TABLES = parse_tables(invoices="""
    id,vendor,date,end,amount
    a1,A,2021-01-27,,1
    a2,A,2021-02-27,,1
    a3,A,2021-03-27,,1
    a4,A,2021-04-30,,1
    b1,B,2021-01-01,,
    b2,B,2021-04-02,2021-07-31,
    b2,B,2021-04-02,2021-07-31,
    c,C,,,-2
    """)
# In December, A's spend crosses the threshold and stays above it; a credit brings B's back below.
DECEMBER_TABLES = parse_tables(
    invoices="""
    id,vendor,date,amount
    start,,2021-01-01,
    a0,A,2021-11-30,12
    a1,A,2021-12-01,99.99
    a2,A,2021-12-02,0.01
    a3,A,2021-12-03,20
    b1,B,2021-12-05,2000
    b2,B,2021-12-06,-1000
    """,
    invoice_lines="""
    id,line,item,amount
    a0,1,fell,10
    a0,2,x,2
    a1,3,fell,9
    a1,4,x,32
    a1,5,y,30
    a2,6,z,30
    a3,7,w,19
    """,
    canonical_line_items="item,item_name\nx,Seats",
)

EXAMPLES = [
    Example(
        "alert_volume_rollup",
        APRIL_TABLES,
        "\n".join(
            f"{month},{counts}"
            for month in ("2021-04", "all")
            for counts in ("1,1,1,1", "2,2,1,1", "4,2,1,0", "0,5,2,1")
        ),
    ),
    Example(
        "vendor_alert_digest",
        APRIL_TABLES,
        "A,4,4.00,0,0,0,2,2021-04-29,A generally charges between on 27 day of each month invoices"
        " are sent. On 2021-04-29, an invoice from A has not been received\n"
        "B,3,0.00,1,2,0,0,2021-04-02,First new bill in 3.03 months from vendor B\n"
        "C,1,-2.00,0,0,0,0,,",
    ),
    Example(
        "invoice_alert_context",
        APRIL_TABLES,
        """
        a1,A,2021-01-27,False,False,0,
        a2,A,2021-02-27,False,False,0,
        a3,A,2021-03-27,False,False,0,
        a4,A,2021-04-30,False,False,2,2021-04-29
        b1,B,2021-01-01,False,False,0,
        b2,B,2021-04-02,True,True,0,
        c,C,,False,False,0,
        """,
    ),
    Example(
        "overdue_episodes",
        APRIL_TABLES,
        "A,month,2021-04-01,2021-04-28,2021-04-29,2,2021-04-30,late",
    ),
    Example("overdue_grace_sweep", APRIL_TABLES, "month,0,2,1,1,1"),
    # A's gaps are 31, 28 and 34 days. B's service period ends exactly 120 days after its invoice.
    Example(
        "day_threshold_sweep",
        APRIL_TABLES,
        "vendor_not_seen_in_a_while,30,2021,3,2"
        + "".join(
            f"\nvendor_not_seen_in_a_while,{days},2021,1,1" for days in (45, 60, 90)
        )
        + "".join(f"\naccrual_alert,{days},2021,2,1" for days in (30, 45, 60, 90)),
    ),
    Example(
        "month_to_date_first_crossing",
        DECEMBER_TABLES,
        "A,2021-12-01,2021-12-02,100.00,120.00,True\nB,2021-12-01,2021-12-05,2000.00,1000.00,False",
    ),
    Example(
        "spend_increase_drivers",
        DECEMBER_TABLES,
        """
        A,2021-12-01,1,x,Seats,32.00,2.00,30.00
        A,2021-12-01,2,y,,30.00,0.00,30.00
        A,2021-12-01,3,z,,30.00,0.00,30.00
        """,
    ),
    # December's spend is exactly three times the trailing average.
    Example(
        "spend_multiple_sweep",
        parse_tables(invoices="vendor,date,amount\nA,2021-01-01,900\nA,2021-12-01,300"),
        "\n".join(
            f"0.00,{multiple},1,1,1" for multiple in ("0.50", "1.00", "1.50", "2.00")
        )
        + "".join(f"\n0.00,{multiple},1,0,0" for multiple in ("3.00", "5.00", "8.00")),
    ),
    # B and C are only linked transitively through A, yet B's invoice shortens C's inactivity gap.
    Example(
        "alerts_by_vendor_group",
        parse_tables(
            invoices="id,vendor,date\nc1,C,2021-01-01\nb,B,2021-01-31\nc2,C,2021-05-31",
            vendor_links="vendor,same_as_vendor_id\nC,A\nA,B",
        ),
        "2021-05-31,First new bill in 4.0 months from vendor A,1,1,c2,A",
    ),
    Example(
        "vendor_alert_notices",
        parse_tables(invoices="""
            id,vendor,date,end
            first,A,2020-09-01,
            a,A,2021-01-01,2022-01-01
            b,A,2021-01-02,2022-01-01
            c,A,2021-01-08,2022-01-01
            d,A,2021-01-09,2022-01-01
            e,A,2021-01-23,2022-01-01
            f,,2021-01-30,2022-01-01
            g,,2021-01-31,2022-01-01
            """),
        """
        A,2021-01-01,2,2021-01-01,2021-01-01,1,2
        A,2021-01-08,2,2021-01-02,2021-01-08,2
        A,2021-01-15,1,2021-01-09,2021-01-09,2
        A,2021-01-23,1,2021-01-23,2021-01-23,2
        ,2021-01-30,1,2021-01-30,2021-01-30,2
        ,2021-02-06,1,2021-01-31,2021-01-31,2
        """,
    ),
]
