"""A reference protobuf encoder and decoder for payloads that shares no code with the library's decoder."""

import gzip
import struct
import zlib

METRIC_TYPES = ("DOUBLE", "FLOAT", "INT64", "INT32", "BOOL", "STRING", "BYTES")
METRIC_FIELDS = {
    1: ("name", "text"),
    2: ("type", "enum"),
    3: ("double_value", "double"),
    4: ("float_value", "float"),
    5: ("long_value", "integer"),
    6: ("int_value", "integer"),
    7: ("bool_value", "bool"),
    8: ("string_value", "text"),
    9: ("bytes_value", "bytes"),
}
POSITION_FIELDS = {
    1: ("latitude", "double"),
    2: ("longitude", "double"),
    3: ("altitude", "double"),
    4: ("dilution", "double"),
    5: ("heading", "double"),
    6: ("speed", "double"),
    7: ("fix_ms", "integer"),
    8: ("satellites", "integer"),
    9: ("status", "integer"),
}
PAYLOAD_FIELDS = {
    1: ("millis", "integer"),
    2: ("gps", POSITION_FIELDS),
    5000: ("metrics", METRIC_FIELDS),
    5001: ("body", "bytes"),
}


def encode_varint(value):
    value %= 1 << 64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value >> 7)
    )


def _encode_field(field_number, field_type, value):
    if field_type == "double":
        return encode_varint(field_number * 8 + 1) + struct.pack("<d", value)
    if field_type == "float":
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if field_type in ("integer", "bool", "enum"):
        return encode_varint(field_number * 8) + encode_varint(
            METRIC_TYPES.index(value) if field_type == "enum" else value
        )
    data = (
        encode(value, field_type)
        if isinstance(field_type, dict)
        else value.encode() if field_type == "text" else value
    )
    return encode_varint(field_number * 8 + 2) + encode_varint(len(data)) + data


def encode(message, fields=PAYLOAD_FIELDS):
    """Serialize a message dict to protobuf bytes, omitting fields that are None."""
    data = b""
    for field_number, (name, field_type) in fields.items():
        values = message.get(name, []) if name == "metrics" else [message.get(name)]
        data += b"".join(
            _encode_field(field_number, field_type, value)
            for value in values
            if value is not None
        )
    return data


def _read_varint(data, offset):
    value = shift = 0
    while True:
        value |= data[offset] % 128 << shift
        offset, shift = offset + 1, shift + 7
        if data[offset - 1] < 128:
            return value, offset


def _decode_value(raw, field_type):
    if isinstance(field_type, dict):
        nested_message = _parse_message(raw, field_type)
        if (
            field_type[1][0] not in nested_message
            or field_type[2][0] not in nested_message
        ):
            raise ValueError("a required field is missing")
        return nested_message
    decoders = {
        "double": lambda: struct.unpack("<d", raw)[0],
        "float": lambda: struct.unpack("<f", raw)[0],
        "integer": lambda: raw - (raw >> 63 << 64),
        "bool": lambda: raw != 0,
        "enum": lambda: METRIC_TYPES[raw],
        "text": lambda: raw.decode(errors="replace"),
        "bytes": lambda: raw,
    }
    return decoders[field_type]()


def _parse_message(data, fields):
    message, offset = {}, 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if field_number == 0:
            raise ValueError("there is no field 0")
        if wire_type == 0:
            raw, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            raw = data[offset : offset + size]
            offset = offset + size
            if offset > len(data):
                raise ValueError("the message is cut")
        if field_number in fields:
            name, field_type = fields[field_number]
            value = _decode_value(raw, field_type)
            message[name] = (
                [*message.get(name, []), value] if name == "metrics" else value
            )
    return message


def decode(data):
    """Return a payload's encoding and its decoded dict, or ("undecodable", None) if decoding fails."""
    for encoding, decompress in (("gzip", gzip.decompress), ("plain", bytes)):
        try:
            if data is not None and (data or encoding == "plain"):
                return encoding, {
                    "metrics": [],
                    **_parse_message(decompress(data), PAYLOAD_FIELDS),
                }
        except (
            OSError,
            EOFError,
            zlib.error,
            ValueError,
            LookupError,
            TypeError,
            struct.error,
        ):
            continue
    return "undecodable", None
