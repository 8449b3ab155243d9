"""Column expressions that turn raw text records into typed fields.

All parsers are built from Spark's own string functions, so they run inside whole-stage
code generation; none of them calls Python per row. Each returns a struct column with a
``valid`` flag, so a job can keep good rows and set the others aside from one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Whole numbers and decimal numbers as they may appear in text records.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Largest epoch-seconds value a sensor line may carry; longer numbers are milliseconds.
MAX_EPOCH_SECONDS = 9_999_999_999


def _whole_number(text: Column, cast_to: str) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(cast_to))


def sensor_line(line: Column | str, sep: str = ",") -> Column:
    """Parse ``id,epoch_seconds,temperature`` into a struct.

    Fields are trimmed of surrounding spaces. A line is valid when it has exactly three
    fields, a non-empty id, whole epoch seconds in [0, 9999999999] and a decimal
    temperature; the struct keeps the time both as text (``times``) and as ``ts``.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, sep, -1)
    id_ = F.trim(F.get(parts, 0))
    times = F.trim(F.get(parts, 1))
    temp_text = F.trim(F.get(parts, 2))
    ts = _whole_number(times, "bigint")
    temperature = F.when(temp_text.rlike(DECIMAL_TEXT), temp_text.try_cast("double"))
    valid = ((F.size(parts) == 3) & (id_ != "")
             & ts.between(0, MAX_EPOCH_SECONDS) & temperature.isNotNull())
    return F.struct(
        id_.alias("id"), times.alias("times"), ts.alias("ts"),
        temperature.alias("temperature"), F.coalesce(valid, F.lit(False)).alias("valid"))


# Access log time, e.g. 18/Aug/2021:09:35:10 +0800.
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def access_log_line(line: Column | str) -> Column:
    """Parse a web server access log line into a struct of typed request fields.

    ``ip`` is the text before the first space; the time is the text between the first
    ``[`` and the next ``]``; method and url are the first two space-separated tokens
    between the first and the last double quote, the url cut before its first ``?``;
    elapsed_ms is the line's last space-separated token as an INT. A line missing any
    part, or with an impossible date, is not valid.

    Fields are cut by character positions (``instr``, ``substring_index``), which stay
    linear in the line length even for very long URLs.
    """
    line = F.col(line) if isinstance(line, str) else line
    first_space = F.instr(line, " ")
    ip = F.substring_index(line, " ", 1)
    open_bracket = F.instr(line, "[")
    after_bracket = F.substring(line, open_bracket + 1, F.length(line))
    has_time = (open_bracket > 0) & (F.instr(after_bracket, "]") > 0)
    time_text = F.substring_index(after_bracket, "]", 1)
    first_quote = F.instr(line, '"')
    last_quote = F.length(line) - F.instr(F.reverse(line), '"') + 1
    has_quotes = (first_quote > 0) & (last_quote > first_quote)
    quoted = F.substring(line, first_quote + 1, last_quote - first_quote - 1)
    method = F.substring_index(quoted, " ", 1)
    has_url = F.instr(quoted, " ") > 0
    raw_url = F.substring_index(F.substring(quoted, F.length(method) + 2, F.length(quoted)), " ", 1)
    url = F.substring_index(raw_url, "?", 1)
    last_token = F.substring_index(line, " ", -1)
    elapsed = _whole_number(last_token, "int")
    ts = F.try_to_timestamp(time_text, F.lit(ACCESS_LOG_TIME_FORMAT))
    valid = ((first_space > 0) & (ip != "") & has_time & ts.isNotNull()
             & has_quotes & (method != "") & has_url & (raw_url != "") & elapsed.isNotNull())
    return F.struct(ip.alias("ip"), ts.alias("ts"), method.alias("method"), url.alias("url"),
                    elapsed.alias("elapsed_ms"), F.coalesce(valid, F.lit(False)).alias("valid"))


def response_status(line: Column | str) -> Column:
    """The response status of an access log line: the first token after the last double
    quote when it is three digits, else null."""
    line = F.col(line) if isinstance(line, str) else line
    digits = F.regexp_extract(F.substring_index(line, '"', -1), r"^ *([0-9]{3})(?: |\z)", 1)
    return F.nullif(digits, F.lit("")).cast("int")


# Payload of an application message: nine text fields.
MESSAGE_PAYLOAD_FIELDS = (
    "user_guid", "user_type", "user_company_id", "user_org_id", "user_school_id",
    "upload_time", "question_id", "question_period_id", "question_subject_id",
)
MESSAGE_PAYLOAD_SCHEMA = StructType([StructField(n, StringType()) for n in MESSAGE_PAYLOAD_FIELDS])
CORRUPT_FIELD = "_corrupt_record"


def envelope_schema(payload: StructType | None = MESSAGE_PAYLOAD_SCHEMA) -> StructType:
    """Envelope fields, all bound by name. ``send_time`` is read as text so that both a
    JSON number and a quoted number survive; a corrupt-record field marks bad JSON."""
    fields = [StructField("app_id", StringType()), StructField("send_time", StringType()),
              StructField("serial_number", StringType())]
    if payload is not None:
        fields.append(StructField("data", payload))
    fields.append(StructField(CORRUPT_FIELD, StringType()))
    return StructType(fields)


def json_envelope(value: Column | str, payload: StructType | None = MESSAGE_PAYLOAD_SCHEMA) -> Column:
    """Bind a JSON envelope by field name; the struct's ``valid`` is false for null,
    truncated or otherwise malformed JSON (Spark returns a struct of nulls for those), also
    when more text follows the object."""
    value = F.col(value) if isinstance(value, str) else value
    parsed = F.from_json(value, envelope_schema(payload),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})
    fields = [parsed["app_id"].alias("app_id"), parsed["send_time"].alias("send_time_text"),
              _whole_number(parsed["send_time"], "bigint").alias("send_time"),
              parsed["serial_number"].alias("serial_number")]
    if payload is not None:
        fields.append(parsed["data"].alias("data"))
    # Spark reads up to the end of the first object; as a list's item, the text must be one object
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    valid = value.isNotNull() & parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull() & alone
    return F.struct(*fields, F.coalesce(valid, F.lit(False)).alias("valid"))
