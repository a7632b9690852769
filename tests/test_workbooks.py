import io
from datetime import date

import pytest

from gridmarket.plans.ingestion import WORKBOOK_COLUMNS, ingest_workbooks
from gridmarket.sources.store import CuratedStore
from gridmarket.sources.workbook import read_first_sheet
from tests.landed_files import make_zip
from tests.rows import column, collect_sorted

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def text(value):
    return f'<c t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def make_workbook(header, *rows, shared="", properties=""):
    """Build an XLSX workbook whose first tab is stored in sheet2.xml."""
    rows_xml = "".join(
        f"<row>{cells}</row>" for cells in ("".join(map(text, header)), *rows)
    )
    return make_zip(
        {
            "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties}<sheets>'
            '<sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": "<Relationships>"
            '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
            "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><row>{text('notes')}</row></worksheet>",
            "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}>"
            f"<sheetData>{rows_xml}</sheetData></worksheet>",
            "xl/sharedStrings.xml": f"<sst {MAIN}>{shared}</sst>",
            "xl/styles.xml": f"<styleSheet {MAIN}><numFmts>"
            '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; MW&quot;"/></numFmts>'
            '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
            "</styleSheet>",
        }
    )


def read_first_sheet_rows(content):
    return [
        row
        for batch in read_first_sheet(io.BytesIO(content))
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(
    "cell, expected",
    [
        (text(' Cañada &amp; "Söhne"\n2 '), ' Cañada & "Söhne"\n2 '),
        (text("a_x000D_b_x005F_x0041_"), "a\rb_x0041_"),
        ('<c t="s"><v>0</v></c>', "rich text"),
        ('<c t="str"><f>A1</f><v>formula</v></c>', "formula"),
        ('<c t="e"><v>#N/A</v></c>', None),
        ('<c s="1"><v>45838</v></c>', "2025-06-30"),
        ('<c s="2"><v>45838.75</v></c>', "2025-06-30 18:00:00"),
        ('<c s="3"><v>12.5</v></c>', "12.5"),
        ('<c s="1"/>', None),
    ],
)
def test_parses_cell_values(cell, expected):
    shared = "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>"
    rows = read_first_sheet_rows(
        make_workbook(["a", "b"], text("x") + cell, shared=shared)
    )
    assert rows == [{"a": "x", "b": expected}]


def test_supports_1904_date_system():
    content = make_workbook(
        ["a"], '<c s="1"><v>1</v></c>', properties='<workbookPr date1904="1"/>'
    )
    assert read_first_sheet_rows(content) == [{"a": "1904-01-02"}]


def test_ingest_unions_workbooks_by_column_name_and_rejects_corrupt_files(
    spark, tmp_path, target
):
    date_xml = "<v>45838</v></c>"
    first = make_workbook(
        WORKBOOK_COLUMNS, f'<c><v>1</v></c><c s="1">{date_xml}<c r="F2"><v>2.5</v></c>'
    )
    second = make_workbook(
        WORKBOOK_COLUMNS[::-1], f'<c s="1">{date_xml}<c r="H2"><v>2.0</v></c>'
    )
    folder = tmp_path / "workbooks"
    folder.mkdir()
    for name, content in {
        "a.xlsx": first,
        "b.xlsx": second,
        "cut_off.xlsx": first[:99],
    }.items():
        (folder / name).write_bytes(content)

    assert collect_sorted(ingest_workbooks(spark, folder, target)) == [
        (1, date(2025, 6, 30), None, None, None, 2.5, None, None),
        (2, None, None, None, None, None, None, "2025-06-30"),
    ]
    rejected_df = CuratedStore(spark, target).rejected("master_list_workbooks")
    assert column(rejected_df, "file_name") == ["cut_off.xlsx"]
