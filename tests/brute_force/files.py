from datetime import timedelta

from tests.brute_force import basics as b


def scan_csv(db):
    for file in db.cook_files:
        records = b.parse_csv_columns(file.file_text, "timestamp", "temperature") or []
        yield from (
            (file.file_id, row_no, *fields) for row_no, fields in enumerate(records, 1)
        )


def scan_json_array(db):
    for file in db.post_files:
        yield from (
            (file.file_id, pos, b.as_json(e))
            for pos, e in enumerate(b.parse_json_array(file))
        )


def project_readings(db):
    for file in db.cook_files:
        for seq, value in enumerate(b.parse_temperatures(file)):
            yield file.file_id, seq, (
                file.modified_at + timedelta(seconds=seq)
            ).isoformat(), value


def check_source_files(db):
    def build_row(source, file, error, invalid_flags):
        status = error or "ok" if file.file_text else "empty"
        counts = (
            (len(invalid_flags), sum(invalid_flags)) if status == "ok" else (None, None)
        )
        return source, file.file_id, status, *counts

    for file in db.post_files:
        value = b.json_value(file.file_text)
        error = "invalid_json" if value is b.INVALID else "not_array"
        invalid_flags = [
            not isinstance(element, dict) for element in b.parse_json_array(file)
        ]
        yield build_row(
            "post_files",
            file,
            None if isinstance(value, list) else error,
            invalid_flags,
        )
    for file in db.cook_files:
        records = b.parse_csv_columns(file.file_text, "temperature")
        invalid_flags = [b.parse_decimal(field) is None for (field,) in records or []]
        yield build_row(
            "cook_files",
            file,
            "missing_column" if records is None else None,
            invalid_flags,
        )
