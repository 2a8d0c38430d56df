"""Typed cells of record lines, many lines at a time.

Spark hands files or lines over in Arrow batches.  The texts of files are cut into lines here, a few
megabytes at a time, so what a file's records have in common is sent once and not with every
line.  Fields are split and typed column by column, so the cost of a record hardly depends on how
many columns its schema has.  The rules are those of ``ledgerlane.sources.records``.
"""

from __future__ import annotations

from collections.abc import Callable


def line_parser(kept: list[str], columns: list[tuple[str, str | None]], count_nulls: bool = False) -> Callable:
    """A function for ``mapInArrow`` that adds the cells of ``columns`` to the ``kept`` columns of each line.

    Its input also has ``declared``, the JSON text of the record's ``schema_names`` and
    ``schema_types``, and either ``line`` or ``text``, a whole file, whose records are numbered in
    ``record_no``, the last of the ``kept`` columns.  ``columns`` are names, each with the declared
    type whose values it holds as they are; fields of another declared type are left as text
    in ``other_fields``, with their types in ``other_types``.

    With ``count_nulls``, the lines stay in the task: each distinct row of the ``kept`` columns in a batch comes
    with ``n_records`` and, in place of each cell, how many are null under the declared type.
    """

    # All helpers are local, so the function ships by value: executors need no copy of this package.
    def parse(batches):
        import json
        import re

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        arrow_types = {"Integer": pa.int32(), "Double": pa.float64(), "Boolean": pa.bool_(), "String": pa.string()}
        # Nearly all numbers look like this; the others take the full rules one by one.
        plain = {"Integer": r"^-?[0-9]{1,9}$", "Double": r"^-?[0-9]{1,15}(\.[0-9]{1,15})?$"}

        def integer(text):
            digits = text.lstrip("+-").lstrip("0")
            if not re.fullmatch(r"[+-]?[0-9]+", text) or len(digits) > 10:
                return None
            value = int(digits or "0") * (-1 if text[0] == "-" else 1)
            return value if -(2**31) <= value < 2**31 else None

        def double(text):
            number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?(Inf|Infinity)"
            return float(text) if re.fullmatch(number, text) else None

        rules = {"Integer": integer, "Double": double}
        piece_bytes = 4 << 20

        def line_end(text, begin):
            """Where a piece of ``text`` from ``begin`` ends: after the last line break within reach."""
            end = begin + piece_bytes
            while end < len(text):
                part = bytes(text[begin:end])
                found = max(part.rfind(b"\n"), part.rfind(b"\r"))
                if found >= 0:
                    return begin + found + 1
                end += len(part)
            return len(text)

        def file_lines(files):
            """The record lines of ``files``, numbered for each file, in batches of a few megabytes."""
            pieces, size, last, seen = [], 0, None, 0

            def numbered():
                """Lines of ``pieces``, without each file's first one and blank ones; the last file may go on in the next batch."""
                nonlocal last, seen
                owners, begins, texts = zip(*pieces)
                text = pa.array([bytes(t) for t in texts], pa.binary()).cast(pa.string())
                text = pc.replace_substring(pc.replace_substring(text, "\r\n", "\n"), "\r", "\n")
                cut = pc.split_pattern(text, "\n")
                starts, lines = cut.offsets.to_numpy(), cut.values
                counts = pc.not_equal(pc.ascii_trim(lines, characters=" \t\f\v"), "").to_numpy(zero_copy_only=False)
                counts[starts[:-1][np.array(begins) == 0]] = False
                place = np.flatnonzero(counts)
                owner = np.repeat(np.array(owners), np.diff(starts))[place]
                number = np.arange(1, len(owner) + 1) - np.searchsorted(owner, owner)
                number[owner == last] += seen
                seen = int((owner == owners[-1]).sum()) + (seen if owners[-1] == last else 0)
                last = owners[-1]
                common = files.take(pa.array(owner))
                return pa.RecordBatch.from_arrays(
                    [*common.columns, pa.array(number, pa.int32()), lines.take(pa.array(place))], names=[*files.schema.names, "record_no", "line"]
                )

            texts = files.column("text")
            files = files.select([c for c in files.schema.names if c != "text"])
            files = files.set_column(files.schema.get_field_index("declared"), "declared", files.column("declared").dictionary_encode())
            for row, text in enumerate(texts):
                text, begin = memoryview(text.as_buffer() if text.is_valid else b""), 0
                while begin < len(text):
                    end = line_end(text, begin)
                    pieces.append((row, begin, text[begin:end]))
                    size, begin = size + end - begin, end
                    if size >= piece_bytes:
                        yield numbered()
                        pieces, size = [], 0
            if pieces:
                yield numbered()

        def typed(fields, kind):
            """The values of ``fields``, null where one is missing or fails its type."""
            nothing = pa.scalar(None, pa.string())
            if kind == "Boolean":
                lower = pc.ascii_lower(fields)
                known = pc.is_in(lower, value_set=pa.array(["true", "false"]))
                return pc.equal(pc.if_else(known, lower, nothing), "true")
            simple = pc.match_substring_regex(fields, plain[kind])
            values = pc.if_else(simple, fields, nothing).cast(arrow_types[kind])
            rest = pc.fill_null(pc.invert(simple), False)
            if pc.any(rest).as_py():
                found = pa.array([rules[kind](text) for text in fields.filter(rest).to_pylist()], arrow_types[kind])
                values = pc.replace_with_mask(values, rest, found)
            return values

        def split(lines):
            """Where each line's fields begin, and the fields of all lines, null where they are empty.

            The fields are cut out of the lines' bytes, which lie one after another: separators and
            quotes are taken away, and what a field has left runs up to where the next one begins.
            """
            _, ends, text = lines.buffers()
            ends = np.frombuffer(ends, np.int32)[lines.offset:lines.offset + len(lines) + 1]
            text = np.frombuffer(text or b"", np.uint8)[ends[0]:ends[-1]]
            ends = ends - ends[0]
            commas, quotes = np.flatnonzero(text == ord(",")), text == ord('"')
            before = np.zeros(len(text) + 1, np.int32)  # quotes before each byte
            if quotes.any():
                np.cumsum(quotes, out=before[1:])
                line = np.repeat(before[ends[:-1]], np.diff(np.searchsorted(commas, ends)))
                commas = commas[(before[commas] - line) % 2 == 0]
            cuts = np.searchsorted(commas, ends)
            starts = cuts + np.arange(len(ends))
            left = ~quotes
            left[commas] = False
            bounds, inner = np.empty(starts[-1] + 1, np.int32), np.ones(starts[-1] + 1, bool)
            inner[starts] = False
            bounds[starts] = ends - cuts - before[ends]
            bounds[inner] = commas - np.arange(len(commas)) - before[commas]
            filled = np.packbits(np.diff(bounds) > 0, bitorder="little")
            return starts, pa.StringArray.from_buffers(len(bounds) - 1, *map(pa.py_buffer, (bounds, text[left], filled)))

        def cells_of(lines, names, types):
            """The added columns for lines of one schema."""
            n = len(lines)
            starts, fields = split(lines)
            width = np.diff(starts)
            values, wrong = {}, np.zeros((n, len(names)), bool)
            for i, (name, kind) in enumerate(zip(names, types)):
                field = fields.take(pa.array(starts[:-1] + i, mask=width <= i))
                value = field if kind == "String" else typed(field, kind)
                if count_nulls:
                    values.setdefault(name, value.is_null())
                    continue
                wrong[:, i] = pc.and_(field.is_valid(), value.is_null()).to_numpy(zero_copy_only=False)
                values.setdefault(name, (kind, field, value))
            if count_nulls:
                return [values.get(name, pa.array(np.ones(n, bool))) for name, _ in columns]
            out, other = [], {}
            for i, (name, kind) in enumerate(columns):
                declared, field, value = values.get(name, (kind, None, None))
                if declared != kind:
                    other[i] = field, declared
                out.append(pa.nulls(n, arrow_types[kind or "String"]) if value is None or declared != kind else value)
            bad = pa.array(names, pa.string()).take(pa.array(np.nonzero(wrong)[1]))
            ends = np.concatenate([[0], np.cumsum(wrong.sum(axis=1))]).astype(np.int32)
            out += [pa.array(width, pa.int32()), pa.array(np.full(n, len(names)), pa.int32()), pa.ListArray.from_arrays(pa.array(ends), bad)]
            texts = pa.list_(pa.string())
            if not other:
                return [*out, pa.nulls(n, texts), pa.nulls(n, texts)]
            missing = pa.nulls(n, pa.string()), None
            by_column = pa.concat_arrays([other.get(i, missing)[0] for i in range(len(columns))])
            by_row = by_column.take(pa.array(np.arange(len(by_column)).reshape(-1, n).T.ravel()))
            steps = pa.array(np.arange(n + 1, dtype=np.int32) * len(columns))
            kinds = pa.array([other.get(i, missing)[1] for i in range(len(columns))], pa.string())
            return [*out, pa.ListArray.from_arrays(steps, by_row), pa.ListArray.from_arrays(steps, kinds.take(pa.array(np.tile(np.arange(len(kinds)), n))))]

        def summed(rows, nulls):
            """One row for each distinct row of the kept columns: its number of lines and of nulls in each column."""
            names = [f"nulls_{i}" for i in range(len(nulls))]
            table = pa.Table.from_arrays([*(rows.column(k) for k in kept), *nulls], names=[*kept, *names])
            sums = table.group_by(kept).aggregate([([], "count_all"), *((c, "sum") for c in names)])
            counts = [sums.column(c).cast(pa.int64()) for c in ("count_all", *(f"{c}_sum" for c in names))]
            out = pa.Table.from_arrays([*(sums.column(k) for k in kept), *counts], names=[*kept, "n_records", *(name for name, _ in columns)])
            return out.combine_chunks().to_batches()

        added = [*(name for name, _ in columns), "n_fields", "n_schema", "bad_columns", "other_fields", "other_types"]
        for batch in (part for b in batches for part in (file_lines(b) if "text" in b.schema.names else [b])):
            schemas = batch.column("declared").dictionary_encode()
            codes = schemas.indices.to_numpy()
            for code in np.unique(codes):
                declared = json.loads(schemas.dictionary[int(code)].as_py())
                rows = batch if len(schemas.dictionary) == 1 else batch.take(pa.array(np.flatnonzero(codes == code)))
                cells = cells_of(rows.column("line").cast(pa.string()), declared["schema_names"], declared["schema_types"])
                if count_nulls:
                    yield from summed(rows, cells)
                    continue
                yield pa.RecordBatch.from_arrays([*(rows.column(k) for k in kept), *cells], names=[*kept, *added])

    return parse
