"""Export files: CSV and .xlsx decoding round trips, and CSV output with a BOM."""

from __future__ import annotations

import glob
import os
import zipfile

from marketlens.sources import exports, files


def write_xlsx(path, rows, date_cells=()):
    """A minimal workbook: shared strings for text, numbers inline, optional date style."""
    strings, index = [], {}
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if value is None:
                continue
            if (r - 1, c) in date_cells:
                cells.append(f'<c r="{ref}" s="1"><v>{value}</v></c>')
            elif isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                if value not in index:
                    index[value] = len(strings)
                    strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{index[value]}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(sheet_rows)}</sheetData></worksheet>")


def test_xlsx_round_trip_with_banner_sparse_cells_and_dates(spark, scratch):
    # made-up XHS-like sheet: banner row, header row, data with a gap and a date serial
    rows = [["笔记数据导出"], ["笔记标题", "首次发布时间", "曝光"], ["标题一", 45658, 1200], ["标题二", None, 3.5]]
    write_xlsx(os.path.join(scratch, "notes.xlsx"), rows, date_cells={(2, 1)})
    got = sorted((r["row_number"], r["cells"]) for r in files.read_excel_rows(spark, scratch).collect())
    assert got == [
        (0, ["笔记数据导出", "", ""]),
        (1, ["笔记标题", "首次发布时间", "曝光"]),
        (2, ["标题一", "2025-01-01 00:00:00", "1200"]),
        (3, ["标题二", "", "3.5"]),
    ]


def test_csv_exports_keep_quoted_newlines_and_drop_the_bom(spark, scratch):
    # made-up Youzan-like export
    text = '订单号,买家付款时间,收货人手机号/提货人手机号,备注\r\nE1,2025-01-01 10:00:00,13800001111,"两行\n备注"\r\nE2,,13800002222\r\n'
    with open(os.path.join(scratch, "youzan.csv"), "wb") as fh:
        fh.write("﻿".encode() + text.encode("utf-8"))
    rows = sorted(files.read_csv_exports(spark, scratch).where("row_number IS NOT NULL").collect(), key=lambda r: r["row_number"])
    assert [r["row_number"] for r in rows] == [1, 2]
    assert rows[0]["cells"]["订单号"] == "E1" and rows[0]["cells"]["备注"] == "两行\n备注"
    assert rows[1]["cells"]["买家付款时间"] == "" and rows[1]["cells"]["备注"] == ""
    lines = rows_to_lines(spark, files.read_csv_exports(spark, scratch))
    assert exports.detect_platforms(lines).first()["platform"] == "youzan"


def rows_to_lines(spark, df):
    from pyspark.sql import functions as F

    return df.select(
        "file_name",
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("uploaded_at"),
        F.lit("tester").alias("uploaded_by"),
        F.lit(None).cast("string").alias("expected_platform"),
        F.lit("sha").alias("file_sha256"),
        "row_number",
        "cells",
    )


def test_sheet_rows_become_export_lines(spark, scratch):
    write_xlsx(os.path.join(scratch, "jd.xlsx"), [["订单号", "京东价", "客户地址"], ["1", 9.9, "北京"], ["2", None, "上海"]])
    lines = files.export_lines_from_sheet(files.read_excel_rows(spark, scratch))
    got = {r["row_number"]: r["cells"] for r in lines.collect()}
    assert got == {1: {"订单号": "1", "京东价": "9.9", "客户地址": "北京"}, 2: {"订单号": "2", "京东价": "", "客户地址": "上海"}}


def test_csv_output_has_bom_header_and_json_for_nested_columns(spark, scratch):
    df = spark.createDataFrame([(1, ["a", "b"], "中文")], "id int, tags array<string>, name string")
    out = os.path.join(scratch, "out")
    files.write_csv(df.coalesce(1), out)
    part = glob.glob(os.path.join(out, "part-*.csv"))[0]
    raw = open(part, "rb").read()
    assert raw.startswith("﻿id,tags,name".encode())
    assert '1,"[""a"",""b""]",中文' in raw.decode("utf-8")
    back = spark.read.option("header", True).option("escape", '"').csv(out).collect()
    assert back[0]["tags"] == '["a","b"]'



def test_repeated_headers_get_distinct_keys(spark, scratch):
    write_xlsx(os.path.join(scratch, "dup.xlsx"), [["备注", "订单号", "备注", "备注"], ["a", "1", "b", "c"]])
    lines = files.export_lines_from_sheet(files.read_excel_rows(spark, scratch))
    assert lines.first()["cells"] == {"备注": "a", "订单号": "1", "备注.1": "b", "备注.2": "c"}


def test_zhihu_csv_named_xls_reads_as_sheet_rows(spark, scratch):
    from pyspark.sql import functions as F

    from marketlens.sources import sheets

    # made-up Zhihu export: BOM before the header, a qa post with plays
    text = "标题,发布时间,链接,阅读,播放,点赞,喜欢,评论,收藏,分享\r\n问答一,2025-03-12,https://example.invalid/1,1426,30,19,0,10,16,4\r\n"
    with open(os.path.join(scratch, "内容分析.xls"), "wb") as fh:
        fh.write("﻿".encode() + text.encode("utf-8"))
    rows = files.read_csv_rows(spark, scratch).select(
        "file_name",
        F.lit("zhihu").alias("source"),
        F.lit(None).cast("bigint").alias("account_id"),
        F.lit("qa").alias("content_type"),
        F.lit("2025-04-06 13:58:55").cast("timestamp_ntz").alias("uploaded_at"),
        "row_number",
        "cells",
    )
    got = sheets.parse_zhihu(rows).first()
    assert (got["title"], str(got["publish_date"]), got["reads"], got["plays"]) == ("问答一", "2025-03-12", 1426, 30)
