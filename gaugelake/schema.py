"""Column groups and format constants shared by all jobs."""

KEY_COLUMNS = ("reading_time", "item")
READING_COLUMNS = (*KEY_COLUMNS, "reading_value", "source_file", "created_at")
MONTH_COLUMNS = ("reading_year", "reading_month")
EXPORT_KEY_COLUMNS = ("file_path", "member_no")

# Export format: file suffixes, header line count, and the separator between an item's ID, name and unit.
EXPORT_SUFFIX = ".csv"
ARCHIVE_SUFFIX = ".zip"
HEADER_LINES = 3
ITEM_SEPARATOR = "<|>"

# Scan statuses for archives and exports.
DECODED = "decoded"
UNMATCHED = "unmatched"
UNDECODABLE = "undecodable"
CORRUPT_ARCHIVE = "corrupt_archive"

# Verdict for a body line that passes validation.
VALID = "sound"

Month = tuple[int, int] | tuple[None, None]
