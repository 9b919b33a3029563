"""Test cases for invoice gaps, service end dates and gap-filled time series."""

from datetime import date, timedelta

from tests.examples import Example, parse_tables

# B has no valid date. The row with a null vendor still counts towards the calendar range.
SPRING_TABLES = parse_tables(invoices="""
    id,vendor,date,amount
    a,A,2020-02-29,10.005
    a,A,2020-2-29,10.005
    ,A,2020-04-01,
    b,A,2020-04-01,-5
    c,A,2020-04-30,
    d,A,,99
    e,B,2020-02-30,7
    f,,2020-03-15,1
    """)
BILLING_PATTERN_TABLES = parse_tables(invoices="""
    vendor,date
    A,2020-03-31
    A,2020-03-31
    A,2020-01-05
    B,2020-09-30
    B,2020-12-31
    C,
    ,2020-01-01
    """)
SERVICE_PERIOD_TABLES = parse_tables(
    invoices="""
    id,vendor,date,end
    a,A,2020-01-10,2020-03-01
    b,A,2020-01-10,2020-01-01
    b,A,,2020-02-01
    c,,2020-01-10,
    ,A,2020-01-10,2021-01-10
    """,
    invoice_lines="""
    id,line,item,end
    a,1,x,2020-03-02
    a,2,,9999-12-31
    orphan,3,x,2030-01-01
    ,4,x,2030-01-01
    """,
)

EXAMPLES = [
    Example(
        "invoice_gaps",
        SPRING_TABLES,
        """
        a,A,2020-02-29,
        a,A,2020-02-29,0
        b,A,2020-04-01,32
        ,A,2020-04-01,0
        c,A,2020-04-30,29
        d,A,,
        e,B,,
        f,,2020-03-15,
        """,
    ),
    Example(
        "latest_period_end", SERVICE_PERIOD_TABLES, "a,2020-03-02\nb,2020-02-01\nc,"
    ),
    Example(
        "invoice_line_detail",
        SERVICE_PERIOD_TABLES,
        """
        a,A,2020-01-10,1,x,2020-03-01,2020-03-02,2020-03-02,52
        a,A,2020-01-10,2,,2020-03-01,,2020-03-01,51
        b,A,2020-01-10,,,2020-01-01,,2020-01-01,-9
        b,A,,,,2020-02-01,,2020-02-01,
        c,,2020-01-10,,,,,,
        ,A,2020-01-10,,,2021-01-10,,2021-01-10,366
        """,
    ),
    Example(
        "vendor_calendar_day",
        SPRING_TABLES,
        "\n".join(
            f"{v},{date(2020, 2, 1) + timedelta(n)}" for v in "AB" for n in range(91)
        ),
    ),
    Example(
        "vendor_calendar_month",
        SPRING_TABLES,
        "\n".join(f"{vendor},2020-0{month}-01" for vendor in "AB" for month in "2345"),
    ),
    Example("vendor_calendar_quarter", SPRING_TABLES, "A,2020-04-01\nB,2020-04-01"),
    Example(
        "monthly_spend",
        SPRING_TABLES,
        """
        A,2020-02-01,20.02
        A,2020-03-01,0.00
        A,2020-04-01,-5.00
        A,2020-05-01,0.00
        B,2020-02-01,0.00
        B,2020-03-01,0.00
        B,2020-04-01,0.00
        B,2020-05-01,0.00
        """,
    ),
    Example(
        "stream_monthly_spend",
        SPRING_TABLES,
        "A,2020-02-01,2,20.02,2020-02-29\nA,2020-04-01,3,-5.00,2020-04-01",
    ),
    Example(
        "trailing_spend_average",
        parse_tables(invoices="vendor,date,amount\nA,2020-01-31,120\nA,2020-12-01,60"),
        "A,2020-01-01,120.00,\n"
        + "".join(f"A,2020-{month:02}-01,0.00,\n" for month in range(2, 12))
        + "A,2020-12-01,60.00,15.0\nA,2021-01-01,0.00,5.0",
    ),
    Example("usual_billing_day_month", BILLING_PATTERN_TABLES, "A,31\nB,30\nC,0"),
    Example("usual_billing_day_quarter", BILLING_PATTERN_TABLES, "A,91\nB,92\nC,0"),
    Example(
        "period_activity_month",
        SPRING_TABLES,
        """
        A,2020-02-01,2020-02-29,True
        A,2020-03-01,,False
        A,2020-04-01,2020-04-01,True
        A,2020-05-01,,False
        B,2020-02-01,,False
        B,2020-03-01,,False
        B,2020-04-01,,False
        B,2020-05-01,,False
        """,
    ),
    Example(
        "period_activity_quarter",
        SPRING_TABLES,
        "A,2020-04-01,2020-04-01,True\nB,2020-04-01,,False",
    ),
    Example(
        "billing_streak_month",
        parse_tables(
            invoices="vendor,date\nA,2020-1-31\nA,2020-2-1\nA,2020-3-15\nB,2020-1-9\nB,2020-3-9"
        ),
        """
        A,2020-01-01,2020-01-31,True,False
        A,2020-02-01,2020-02-01,True,False
        A,2020-03-01,2020-03-15,True,False
        A,2020-04-01,,False,True
        B,2020-01-01,2020-01-09,True,False
        B,2020-02-01,,False,False
        B,2020-03-01,2020-03-09,True,False
        B,2020-04-01,,False,False
        """,
    ),
    # The first quarter starts before the calendar range, so it does not count towards a streak.
    Example(
        "billing_streak_quarter",
        parse_tables(
            invoices="vendor,date\nA,2020-02-10\nA,2020-06-30\nA,2020-07-01\nB,2020-09-30"
        ),
        """
        A,2020-04-01,2020-06-30,True,False
        A,2020-07-01,2020-07-01,True,False
        A,2020-10-01,,False,True
        B,2020-04-01,,False,False
        B,2020-07-01,2020-09-30,True,False
        B,2020-10-01,,False,False
        """,
    ),
]
