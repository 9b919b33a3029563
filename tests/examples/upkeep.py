"""Test cases for data quality checks, invoice corrections and ingestion."""

from tests.examples import Example, parse_tables

CORRECTION_TABLES = parse_tables(
    invoices="""
    id,vendor,date,end,amount,received_at
    a,A,2021-01-10,2021-12-31,100,
    late,A,2021-01-20,,7,2021-02-01
    punctual,A,2021-01-31,,1,2021-01-31T23:59:59
    """,
    invoice_corrections="""
    correction_id,corrected_at,voided,id,vendor,date,end,amount
    3,2021-03-05,yes,a,,,,
    1,2021-05-05,no,a,B,2021-01-10,2021-12-31,50
    2,2021-05-05,no,a,B,2021-02-10,2021-12-31,60
    2,2021-05-05,no,a,B,2021-02-10,2021-12-31,60
    """,
)
ARRIVAL_TABLES = parse_tables(invoices="""
    id,date,amount,received_at
    a,2021-01-30,5,2021-03-01
    a,2021-1-30,5.00,2021-03-01T23:59
    a,2021-01-30,5,
    a,2021-01-29,,2021-03-01
    ,,1,2021-03-02
    """)
PREPAID_MESSAGE_SUFFIX = "in this invoice cover future periods (through 2021-12-31)"

EXAMPLES = [
    Example(
        "invoice_correction_history",
        CORRECTION_TABLES,
        """
        a,1,,,2021-03-05 00:00:00,False,A,2021-01-10,100.00
        a,2,3,2021-03-05 00:00:00,2021-05-05 00:00:00,True,,,
        a,3,1,2021-05-05 00:00:00,2021-05-05 00:00:00,False,B,2021-01-10,50.00
        a,4,2,2021-05-05 00:00:00,,False,B,2021-02-10,60.00
        late,1,,,,False,A,2021-01-20,7.00
        punctual,1,,,,False,A,2021-01-31,1.00
        """,
    ),
    Example(
        "correction_alert_impact",
        CORRECTION_TABLES,
        f"""
        2021-01-10,Line items from vendor A {PREPAID_MESSAGE_SUFFIX},2,1,a,A,withdrawn
        2021-02-10,Line items from vendor B {PREPAID_MESSAGE_SUFFIX},2,1,a,B,added
        """,
    ),
    Example(
        "closed_month_restatements",
        CORRECTION_TABLES,
        """
        A,2021-01-01,2021-02-01,101.00,108.00,7.00
        A,2021-01-01,2021-03-01,108.00,8.00,-100.00
        B,2021-02-01,2021-05-01,0.00,60.00,60.00
        """,
    ),
    Example(
        "stream_invoice_intake",
        ARRIVAL_TABLES,
        """
        a,,2021-01-30,,,,5.00,3,2021-03-01 00:00:00,2021-03-01 23:59:00
        a,,2021-01-29,,,,,1,2021-03-01 00:00:00,2021-03-01 00:00:00
        """,
    ),
    Example(
        "stream_arrival_lateness",
        ARRIVAL_TABLES,
        "2021-02-23,3,0,1,30.3333,31\n2021-03-01,4,1,1,30.3333,31\n2021-03-02,1,1,0,,"
        + "".join(f"\n2021-02-{day},4,1,1,30.3333,31" for day in range(24, 29)),
    ),
    Example(
        "month_completeness",
        ARRIVAL_TABLES,
        "2021-01-01,0,1,0.25,5.00\n2021-01-01,2,4,1.0,15.00",
    ),
    Example(
        "input_quality_report",
        parse_tables(invoices="""
            id,date,amount
            a,2022-1-5,5
            A,2022-01-05,5.00
            NA,2022-02-30,$5
            ,1999-1-1,
            """),
        """
        invoices,invoice_id,4,2,0,2,,
        invoices,canonical_vendor_id,4,4,0,0,,
        invoices,invoice_date,4,0,1,2,1999-01-01,2022-01-05
        invoices,due_date,4,4,0,0,,
        invoices,period_start_date,4,4,0,0,,
        invoices,period_end_date,4,4,0,0,,
        invoices,total_amount,4,1,1,1,,
        invoice_lines,invoice_id,0,0,0,0,,
        invoice_lines,line_item_id,0,0,0,0,,
        invoice_lines,canonical_line_item_id,0,0,0,0,,
        invoice_lines,period_start_date,0,0,0,0,,
        invoice_lines,period_end_date,0,0,0,0,,
        invoice_lines,total_amount,0,0,0,0,,
        invoice_lines,description,0,0,0,0,,
        """,
    ),
    Example(
        "invoice_line_reconciliation",
        parse_tables(
            invoices="id,amount\na,3\nb,3\nc,3\nd,",
            invoice_lines="id,line,amount\na,1,1\na,1,1\na,2,2\nb,3,2.99\nc,4,3\nc,5,n/a\ne,6,1",
        ),
        """
        a,3.00,2,3.00,0.00,match
        b,3.00,1,2.99,0.01,mismatch
        c,3.00,2,3.00,0.00,unreadable
        d,,0,,,no_lines
        e,,1,1.00,,no_header
        """,
    ),
    Example(
        "line_item_mapping_conflicts",
        parse_tables(invoice_lines="""
            line,item,received_at
            1,z,
            1,x,2021-01-01
            1,y,2021-01-01
            1,y,2021-01-01
            2,x,2021-01-01
            2,NA,2021-01-02
            """),
        "1,4,3,z,y",
    ),
    Example(
        "vendor_id_variants",
        parse_tables(invoices="id,vendor\n1,ab\n2,ab\n3,AB\n4, ab\n5,a b\n6,c\n7,C"),
        "AB,ab,1\n ab,ab,1\nc,C,1",
    ),
]
