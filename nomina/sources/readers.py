"""Python table functions that read the bytes of one landed file; for layouts that SQL functions can't read."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

from pyspark.sql.functions import udtf

from nomina.sources.archives import zip_members

ARCHIVE_START = b"PK\x03\x04"


class SurnameList:
    """Surnames and counts of a delimited list, whatever its delimiter, header names, order of columns and line ends.

    Of a ZIP archive, the CSV members are read.
    """

    def eval(self, content: bytes) -> Iterator[tuple[str, str]]:
        content = content or b""
        if content.startswith(ARCHIVE_START):
            for member, _, data in zip_members(content):
                if member.endswith(".csv"):
                    yield from self._names(data)
        else:
            yield from self._names(content)

    def _names(self, content: bytes) -> Iterator[tuple[str, str]]:
        text = content.decode("utf-8-sig", errors="replace")
        lines = io.StringIO(text, newline="")
        head = lines.readline()
        lines.seek(0)
        csv.field_size_limit(max(csv.field_size_limit(), len(text)))  # no field is too long
        rows = csv.reader(lines, delimiter=max(",;\t|", key=head.count))
        header = [cell.strip().lower() for cell in next(rows, [])]
        places = [next((i for i, cell in enumerate(header) if cell in names), None) for names in (("surname", "name"), ("count", "number"))]
        if None not in places:
            for row in rows:
                if len(row) > max(places) and row[places[0]].strip():
                    yield row[places[0]].strip(), row[places[1]].strip()


def surname_list():
    """`SurnameList` as a table function of a content column."""
    return udtf(SurnameList, returnType="name string, count string")
