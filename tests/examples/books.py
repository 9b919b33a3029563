"""Test cases for accounting, vendor and invoice-level reports."""

from tests.examples import Example, parse_tables

ITEMS_CSV = "item,item_name,category\nx,Seats,Software\ny,Desks,"


def monthly(vendor: str, amounts: list) -> str:
    """Build one CSV invoice row per month from January 2020, skipping ``None`` amounts."""
    return "".join(
        f"\n{vendor}{n},{vendor},{2020 + n // 12}-{n % 12 + 1}-5,{amount}"
        for n, amount in enumerate(amounts)
        if amount is not None
    )


EXAMPLES = [
    # A's 10- and 30-day payment terms tie. Imputing would underflow e's date and overflow f's amount.
    Example(
        "repair_invoices",
        parse_tables(
            invoices="""
            id,vendor,date,due,amount
            a,A,2021-01-01,2021-01-11,1
            b,A,2021-02-01,2021-03-03,2
            b,A,2021-02-01,2021-03-03,2
            c,A,junk,2021-03-15,
            d,,,2021-03-15,
            e,A,,1677-09-25,
            f,B,,2021-03-15,
            g,,2021-01-01,2021-01-11,3
            """,
            invoice_lines="""
            id,line,amount
            a,1,99
            c,2,10
            c,2,10
            c,3,-2.5
            d,4,7
            d,5,
            f,6,9e15
            f,7,9e15
            """,
        ),
        """
        a,A,2021-01-01,2021-01-11,,,1.00,given,given
        b,A,2021-02-01,2021-03-03,,,2.00,given,given
        c,A,2021-03-05,2021-03-15,,,7.50,repaired,repaired
        d,,,2021-03-15,,,,missing,missing
        e,A,,1677-09-25,,,,missing,missing
        f,B,,2021-03-15,,,,missing,missing
        g,,2021-01-01,2021-01-11,,,3.00,given,given
        """,
    ),
    # Line 1 spans 91 days (30, 31 and 30 per month). Line 2 ends only 90 days after the invoice.
    Example(
        "accrual_schedule",
        parse_tables(
            invoices="id,vendor,date\na,A,2021-03-31",
            invoice_lines="""
            id,line,start,end,amount
            a,1,2021-04-01,2021-06-30,100
            a,1,2021-04-01,2021-06-30,100
            a,2,2021-04-01,2021-06-29,999
            a,3,2021-06-30,2021-07-01,-0.01
            a,4,2021-09-02,2021-09-01,999
            """,
        ),
        """
        A,2021-04-01,32.97,1
        A,2021-05-01,34.06,1
        A,2021-06-01,32.96,2
        A,2021-07-01,0.00,1
        """,
    ),
    Example(
        "prepaid_balance",
        parse_tables(invoices="""
            id,vendor,date,start,end,amount
            a,A,2021-01-31,2021-01-01,2021-03-31,90
            b,A,2021-02-01,2021-06-01,2021-06-30,5
            c,B,2021-01-01,2021-01-31,2021-02-01,-0.01
            d,,2021-03-02,,,
            """),
        """
        A,2021-01-31,59.00,1
        A,2021-02-28,36.00,2
        A,2021-03-31,5.00,1
        B,2021-01-31,-0.01,1
        """,
    ),
    # B's March invoice had not been received by the start of April.
    Example(
        "point_in_time_overdue",
        parse_tables(invoices="""
            vendor,date,received_at
            A,2021-01-10,
            A,2021-02-10,2021-02-10
            A,2021-03-12,2021-03-31T23:59:59
            A,2021-04-10,2021-04-14T23:00
            B,2021-01-10,
            B,2021-02-10,
            B,2021-03-10,2021-04-01
            C,2021-01-29,
            C,2021-02-28,
            C,2021-03-30,
            """),
        "A,2021-04-01,10,2021-04-11,2021-04-13,3\nC,2021-04-01,28,2021-04-29,2021-04-30,2",
    ),
    Example(
        "service_period_breaks",
        parse_tables(
            invoices="id,vendor\na,A\nb,A",
            invoice_lines="""
            id,line,item,start,end
            a,1,x,2021-01-01,2021-01-31
            a,2,x,2021-01-01,2021-01-31
            b,3,x,2021-01-10,2021-01-12
            b,4,x,2021-02-01,2021-02-28
            b,5,x,2021-02-28,2021-03-30
            b,6,x,2021-04-01,2021-04-30
            b,7,y,2021-01-01,2021-12-31
            """,
        ),
        """
        A,x,b,2021-01-10,2021-01-12,2021-01-31,overlap,3
        A,x,b,2021-02-28,2021-03-30,2021-02-28,overlap,1
        A,x,b,2021-04-01,2021-04-30,2021-03-30,gap,1
        """,
    ),
    Example(
        "payables_not_yet_due",
        parse_tables(invoices="""
            id,date,due,amount
            a,2021-01-01,2021-01-08,10
            b,2021-01-02,2021-01-02,
            c,2021-01-03,2021-01-02,99
            """),
        "2021-01-01,1,10.00,0.00\n2021-01-02,2,10.00,10.00\n2021-01-03,1,10.00,10.00",
    ),
    Example(
        "contract_renewals_due",
        parse_tables(
            invoices="id,vendor,date\na,A,2020-06-01\nb,A,2021-01-01",
            invoice_lines="""
            id,line,item,end,amount
            a,1,x,2021-04-01,12
            a,2,y,2021-04-02,1
            a,3,unlisted,2021-01-02,
            a,4,over,2021-01-01,1
            a,5,renewed,2021-02-01,1
            b,6,renewed,2022-02-01,1
            b,7,short,2021-04-01,1
            """,
            canonical_line_items=ITEMS_CSV,
        ),
        "A,x,Seats,a,2021-04-01,90,12.00\nA,unlisted,,a,2021-01-02,1,",
    ),
    Example(
        "duplicate_invoice_suspects",
        parse_tables(invoices="""
            id,vendor,date,amount,start,end
            a,A,2021-01-01,5,2021-01-01,2021-01-31
            a,A,2021-01-01,5,2021-01-01,2021-01-31
            b,A,2021-01-01,5.00,2021-01-01,2021-01-31
            c,A,2021-01-08,5,,
            d,A,2021-01-16,5,,
            e,B,2021-01-16,5,,
            """),
        "b,A,2021-01-01,5.00,a,0,True\nc,A,2021-01-08,5.00,b,7,False",
    ),
    Example(
        "credit_note_matches",
        parse_tables(invoices="""
            id,vendor,date,amount
            early,A,2020-12-31,-100
            b1,A,2021-01-01,100
            b2,A,2021-02-01,100
            c1,A,2021-03-01,-100
            c2,A,2021-03-01,-100
            surplus,A,2021-03-02,-100
            z,A,2021-04-01,100
            c3,A,2021-04-01,-100
            part,A,2021-04-01,-99
            other,B,2021-04-01,-100
            """),
        """
        early,A,2020-12-31,-100.00,,
        c1,A,2021-03-01,-100.00,b2,2021-02-01
        c2,A,2021-03-01,-100.00,b1,2021-01-01
        surplus,A,2021-03-02,-100.00,,
        c3,A,2021-04-01,-100.00,z,2021-04-01
        part,A,2021-04-01,-99.00,,
        other,B,2021-04-01,-100.00,,
        """,
    ),
    Example(
        "invoice_amount_outliers",
        parse_tables(
            invoices="id,vendor,date,amount"
            + monthly("A", [10] * 6 + [20, 20.01])
            + monthly("few", [10] * 6 + [999, -5])
            + monthly("wide", [1, 2, 3, 4, 5, 6, 14.5, 14.51])
        ),
        "A7,A,20.01,10.0,0.0\nwide7,wide,14.51,4.5,2.0",
    ),
    # A's smaller spike is only detected as an outlier after the larger one is removed.
    Example(
        "clipped_spend_baseline",
        parse_tables(
            invoices="id,vendor,date,amount"
            + monthly("A", [10] * 8 + [100, 10_000])
            + monthly("B", [10] * 7 + [None, 90])
        ),
        "A,10,8,2,10.0,10.00,10.00\nB,8,8,0,20.0,10.00,90.00",
    ),
    Example(
        "spend_level_shifts",
        parse_tables(
            invoices="id,vendor,date,amount"
            + monthly("dearer", [100] * 21 + [1000] * 21)
            + monthly("rarer", [99] * 21 + [None, None, 99] * 7)
            + monthly("reverted", [100] * 18 + [1000] * 18 + [100] * 6)
            + monthly("cent", [100] * 21 + [100.01] * 21)
            + monthly("spike", [100] * 40 + [9000, 100])
        ),
        "dearer,2021-10-01,up,0.0,21,21,100.0,1000.0\nrarer,2021-12-01,down,0.0067,21,7,99.0,33.0",
    ),
    Example(
        "vendor_cadence_profile",
        parse_tables(invoices="""
            vendor,date
            A,2020-12-31
            A,2021-01-24
            A,2021-01-24
            A,2021-02-19
            B,2021-01-01
            B,2021-04-11
            C,2021-01-01
            C,2021-04-12
            D,2021-01-01
            """),
        """
        A,3,2020-12-31,2021-02-19,25.0,26,3,monthly
        B,2,2021-01-01,2021-04-11,100.0,100,1,quarterly
        C,2,2021-01-01,2021-04-12,101.0,101,1,irregular
        D,1,2021-01-01,2021-01-01,,,1,single
        """,
    ),
    # A lapses and reactivates on day 91, B bills again on day 90, and C never bills again.
    Example(
        "vendor_lifecycle_by_month",
        parse_tables(
            invoices="vendor,date\nA,2021-1-1\nA,2021-4-2\nB,2021-1-1\nB,2021-4-1\nC,2021-1-1"
        ),
        "2021-01-01,3,0,0,3\n2021-02-01,0,0,0,3\n2021-03-01,0,0,0,3\n2021-04-01,0,1,2,2",
    ),
    Example(
        "top_vendors_by_quarter",
        parse_tables(
            invoices="id,vendor,date,amount\nlate,K,2021-4-1,3\ncredit,A,2021-4-1,-3"
            + "".join(
                f"\n{v},{v},2021-3-31,{10 if v == 'A' else 1}" for v in "ABCDEFGHIJK"
            )
        ),
        "2021-01-01,1,A,10.00,0.5,\n2021-04-01,1,K,3.00,1.0,11"
        + "".join(
            f"\n2021-01-01,{rank},{v},1.00,0.05,"
            for rank, v in enumerate("BCDEFGHIJ", 2)
        ),
    ),
    Example(
        "item_spend_rollup",
        parse_tables(
            invoices="id,vendor,date\na,A,2021-01-01\nb,,2021-12-31\nc,C,",
            invoice_lines="id,line,item,amount\na,1,x,5\nb,2,x,-2\na,3,y,\na,4,,1\nc,5,x,9",
            canonical_line_items=ITEMS_CSV,
        ),
        """
        item,2021,Software,x,2,3.00,1
        item,2021,unknown,y,1,0.00,1
        item,2021,unknown,,1,1.00,1
        category,2021,Software,,2,3.00,1
        category,2021,unknown,,2,1.00,1
        year,2021,,,4,4.00,1
        """,
    ),
    Example(
        "missing_bill_estimate",
        parse_tables(
            invoices="id,vendor,date,amount"
            + monthly("A", [30, -5, 10])
            + monthly("open", [None, None, 1, 1, 1])
            + monthly("new", [None] * 5 + [1])
        ),
        "A,2020-04-01,10.00,-5.00,30.00,2020-03-05",
    ),
]
