"""The job that starts from CSV files; the files are made up for the test."""

import pytest
from deskmetrics.schemas import TICKET_FIELDS
from deskmetrics.sources.exports import read_ticket_csv
from tests.helpers import BASE


def write(path, header, rows, fields):
    quoted = lambda value: '"' + value.replace('"', '""') + '"' if value else ""
    path.write_text("\n".join([header, *(",".join(quoted(r[f] or "") for f in fields) for r in rows)]) + "\n", encoding="utf-8")


def test_a_missing_field_fails_the_run(spark, scratch):
    write(scratch / "short.csv", ",".join(TICKET_FIELDS[:-1]), [BASE], TICKET_FIELDS[:-1])
    with pytest.raises(ValueError, match="source_system"):
        read_ticket_csv(spark, str(scratch))
