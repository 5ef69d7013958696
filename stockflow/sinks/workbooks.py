"""Export numeric tables as XLSX workbooks, one per group, on the executors.

Spark sorts the rows and renders them as XML. Tasks only stream that text into zip files, so no
group is ever held in memory.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockflow import files
from stockflow.sinks.manifests import retire_stale_files
from stockflow.workspace import materialize, qualify_path

MAX_SHEET_ROWS = 1_048_576

# Namespaces and content types of Office Open XML.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'


def _header_xml(columns: Sequence[str]) -> str:
    cells = "".join(
        f'<c t="inlineStr"><is><t>{escape(name)}</t></is></c>' for name in columns
    )
    return f"<row>{cells}</row>"


def _row_xml(columns: Sequence[str]) -> Column:
    value_cells = (
        F.concat(F.lit("<c><v>"), F.col(name), F.lit("</v></c>")) for name in columns
    )
    cells = (F.coalesce(cell, F.lit("<c/>")) for cell in value_cells)
    return F.concat(F.lit("<row>"), *cells, F.lit("</row>"))


def _relationships_xml(rel_type: str, targets: Iterable[str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _index_parts(sheet_count: int) -> dict[str, str]:
    """Build the workbook, content type and relationship XML parts, keyed by path in the zip."""
    sheet_ids = range(1, sheet_count + 1)
    targets = [f"worksheets/sheet{n}.xml" for n in sheet_ids]
    sheets = "".join(
        f'<sheet name="Sheet{n}" sheetId="{n}" r:id="rId{n}"/>' for n in sheet_ids
    )
    content_types = {
        "workbook.xml": "sheet.main",
        **dict.fromkeys(targets, "worksheet"),
    }
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{content_type}+xml"/>'
        for part, content_type in content_types.items()
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>{overrides}</Types>'
        ),
        "_rels/.rels": _relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml("worksheet", targets),
    }


def _write_workbook(
    stream: BinaryIO,
    header: str,
    rows: Iterator[tuple[int | None, str, int]],
    sheet_rows: int,
) -> dict:
    sheet_count = row_count = control_total = 0
    with zipfile.ZipFile(
        stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3
    ) as workbook:
        for first_row in rows:
            sheet_count += 1
            part = workbook.open(f"xl/worksheets/sheet{sheet_count}.xml", "w")
            with io.TextIOWrapper(part, "utf-8") as sheet:
                sheet.write(
                    f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{header}'
                )
                for _, xml, control_value in islice(
                    chain([first_row], rows), sheet_rows - 1
                ):
                    sheet.write(xml)
                    row_count += 1
                    control_total += control_value
                sheet.write("</sheetData></worksheet>")
        for name, xml in _index_parts(sheet_count).items():
            workbook.writestr(
                zipfile.ZipInfo(name), _XML_DECLARATION + xml, zipfile.ZIP_DEFLATED
            )
    return {"row_count": row_count, "control_total": control_total}


def write_workbooks(
    df: DataFrame,
    folder: str,
    name: str,
    group_col: str,
    order_by: Sequence[str],
    control_expr: Column,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write `<folder>/<name>_<code>.xlsx` for each integer code in `group_col`, including null.

    Rows that overflow a sheet continue on the next, with the header repeated. Returns one row per
    workbook with its code, `row_count`, `path` and `control_total`: the sum of the integer
    expression `control_expr` over the rows written. Workbooks from the previous run with the same
    `name` are retired if their code is no longer present.
    """
    header = _header_xml(df.columns)
    int_fields = ("code", "row_count", "control_total")
    log_schema = pa.schema(
        [*((field, pa.int64()) for field in int_fields), ("path", pa.string())]
    )

    def write_partition(
        target: files.Target, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for code, group in groupby(rows, itemgetter(0)):
            file_name = f"{name}_{'unknown' if code is None else code}.xlsx"
            with target.write(file_name) as stream:
                stats = _write_workbook(stream, header, group, sheet_rows)
            row = {"code": code, "path": files.join(folder, file_name), **stats}
            yield pa.RecordBatch.from_pylist([row], log_schema)

    xml_df = (
        df.repartition(group_col)
        .sortWithinPartitions(group_col, *order_by)
        .select(
            group_col,
            _row_xml(df.columns).alias("xml"),
            F.coalesce(control_expr, F.lit(0)),
        )
    )
    with files.writing_into(qualify_path(df.sparkSession, folder)) as target:
        log_df = xml_df.mapInArrow(
            partial(write_partition, target), from_arrow_schema(log_schema)
        )
        log_df = materialize(log_df.withColumnRenamed("code", group_col), "workbooks")
    retire_stale_files(log_df.select(F.substring_index("path", "/", -1)), folder, name)
    return log_df
