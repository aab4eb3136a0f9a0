"""Serialize a patch backbone directly to ONNX protobuf, so the tests do not depend on an exporter."""


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    content = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(content)) + content
    )


def _encode_repeated_field(field_number, values):
    return b"".join(_encode_field(field_number, value) for value in values)


def _encode_node(op_type, inputs, output, **int_list_attrs):
    attributes = [
        _encode_field(1, name)
        + _encode_repeated_field(8, values)
        + _encode_field(20, 7)
        for name, values in int_list_attrs.items()
    ]
    return (
        _encode_repeated_field(1, inputs)
        + _encode_field(2, output)
        + _encode_field(4, op_type)
        + _encode_repeated_field(5, attributes)
    )


def _encode_tensor(name, array):
    return (
        _encode_repeated_field(1, array.shape)
        + _encode_field(2, 1)
        + _encode_field(8, name)
        + _encode_field(9, array.astype("<f4").tobytes())
    )


def _encode_value_info(name, shape):
    dimensions = _encode_repeated_field(1, [_encode_field(1, size) for size in shape])
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, 1) + _encode_field(2, dimensions))
    )


def build_patch_model(backbone, channels_last):
    height, width, _, out_channels = backbone.kernel.shape
    to_nchw, from_nchw = (
        ((0, 3, 1, 2), (0, 2, 3, 1)) if channels_last else ((0, 1, 2, 3), (0, 1, 2, 3))
    )
    nodes = [
        _encode_node("Transpose", ["picture"], "planes", perm=to_nchw),
        _encode_node(
            "Conv", ["planes", "kernel", "bias"], "sums", strides=(height, width)
        ),
        _encode_node("Clip", ["sums", "zero", "six"], "limited"),
        _encode_node("Transpose", ["limited"], "features", perm=from_nchw),
    ]
    zero = backbone.bias[0] * 0
    weights = {
        "kernel": backbone.kernel.transpose(3, 2, 0, 1),
        "bias": backbone.bias,
        "zero": zero,
        "six": zero + 6,
    }
    input_shape = (1, 3, 224, 224)
    output_shape = (1, out_channels, 224 // height, 224 // width)
    graph = (
        _encode_repeated_field(1, nodes)
        + _encode_field(2, "backbone")
        + _encode_repeated_field(
            5, [_encode_tensor(name, array) for name, array in weights.items()]
        )
        + _encode_field(
            11, _encode_value_info("picture", [input_shape[axis] for axis in from_nchw])
        )
        + _encode_field(
            12,
            _encode_value_info("features", [output_shape[axis] for axis in from_nchw]),
        )
    )
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
    )
