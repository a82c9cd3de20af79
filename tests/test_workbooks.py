import io
import zipfile

from cashcast.sources.workbooks import (date_text, number_text, read_statement_workbooks, unreadable_workbooks,
                                        workbooks_in_folder)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["reference", "Value Date", "Narration", "Debit", "Credit", "Balance", "Channel", "TransactionTime"]


def _workbook(rows: str) -> bytes:
    """A made-up workbook whose first tab is stored second."""
    header = "".join(f'<c r="{chr(65 + i)}1" t="inlineStr"><is><t>{h}</t></is></c>' for i, h in enumerate(HEADER))
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONS}"><sheets><sheet name="June" r:id="b"/>'
                           '<sheet name="Notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/>'
                         '<numFmt numFmtId="165" formatCode="#,##0.00&quot; days&quot;"/></numFmts><cellXfs>'
                         '<xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><r><t>cash</t></r><r><rPr/><t xml:space="preserve"> out</t></r>'
                                '<rPh><t>hint</t></rPh></si></sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"/>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">{header}</row>{rows}'
                                    '</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


GOOD = _workbook(
    '<row r="2"><c r="B2" s="1"><v>45444</v></c><c r="C2" t="s"><v>0</v></c><c r="D2" s="2"><v>0</v></c>'
    '<c r="E2"><v>1234.5600000000001</v></c><c r="F2" t="e"><v>#N/A</v></c><c r="G2"><v>9</v></c></row>'
    '<row r="3"/><row r="5"><c r="A5" t="str"><f>A1</f><v>DEP1</v></c><c s="3"><v>45444.5</v></c>'
    '<c r="D5" t="inlineStr"><is><t>1,000.00</t></is></c><c r="F5"><f>SUM(7)</f><v>7</v></c></row>')


def test_first_tab_becomes_statement_lines(spark, tmp_path):
    books = [(1, 10, "a.xlsx", GOOD), (2, 10, "a.xlsx", GOOD[:300]), (3, 11, "b.xlsx", b"<html>signed out</html>"),
             (4, 11, "c.xlsx", b""), (5, 12, "d.xlsx", _workbook("")), (6, 12, None, None)]
    df = spark.createDataFrame(books, "workbook_id bigint, agent_id bigint, file_name string, content binary")
    got = [tuple(r) for r in read_statement_workbooks(df).orderBy("row_seq").collect()]
    assert got == [
        (1, 10, "a.xlsx", 2, "2024-06-01", None, "cash out", None, "0", "1234.56", None),
        (1, 10, "a.xlsx", 5, "2024-06-01 12:00:00", None, None, "DEP1", "1,000.00", None, "7")]
    assert sorted(r["workbook_id"] for r in unreadable_workbooks(df).collect()) == [2, 3, 4, 6]
    (tmp_path / "x.xlsx").write_bytes(GOOD)
    assert read_statement_workbooks(workbooks_in_folder(spark, str(tmp_path))).count() == 2


def test_numbers_and_dates_become_plain_text():
    assert [number_text(v) for v in ("12500", "1E5", "0.1", "-3.50")] == ["12500", "100000", "0.1", "-3.5"]
    assert [date_text(v) for v in (0.25, 1, 61, 45444.75)] == ["06:00:00", "1900-01-01", "1900-03-01", "2024-06-01 18:00:00"]


def test_all_received_workbooks_are_lines_or_problems(spark, sf_mid):
    from cashcast.sources.tables import statement_workbooks
    books = statement_workbooks(spark, sf_mid)
    lines, problems = read_statement_workbooks(books), unreadable_workbooks(books)
    assert lines.select("workbook_id").distinct().count() + problems.count() == books.count()
    assert lines.where("TransactionDate rlike '^20[0-9]{2}-'").count() > 0.9 * lines.count()
