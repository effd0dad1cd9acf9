"""CSV records whose quoted fields may hold line breaks, read by many tasks to a file.

A task that starts in the middle of a file can't tell whether its first line lies
within a quoted field. So every split is first summarised for both cases, which
tells how each one really starts; then the splits are read on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark import RDD, SparkContext

Line = tuple[int, str]  # byte offset in its file, text

# Text that ends within a quoted field. Only a quote at a field's start opens one; a doubled quote is text.
_OPEN = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+,)*+"[^"]*+(?:""[^"]*+)*+')


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a line ends within a quoted field, given whether it starts in one."""
    if '"' not in line:
        return quoted
    return _OPEN.fullmatch('"' + line if quoted else line) is not None


def _summary(lines: Iterable[Line]) -> Iterator[tuple[str, bool, bool]]:
    """The line end of a file that starts in a split (empty if none does), and how the
    split ends if it starts outside and within a quoted field."""
    end, outside, within = "", False, True
    for offset, line in lines:
        if offset == 0:
            end = "\r" if "\r" in line[:-1] else "\r\n" if line.endswith("\r") else "\n"
        if '"' in line:
            same = outside == within
            outside = ends_quoted(line, outside)
            within = outside if same else ends_quoted(line, within)
    yield end, outside, within


def _rest(lines: Iterable[Line]) -> Iterator[tuple[str, bool]]:
    """What a split holds of the record it starts in, and whether that record goes on after it."""
    text, quoted = [], True
    for _, line in lines:
        text.append("\n" + line)
        quoted = ends_quoted(line, quoted)
        if not quoted:
            break
    yield "".join(text), quoted


def _records(lines: Iterable[Line], quoted: bool, end: str, rest: str) -> Iterator[str]:
    """The records that start in a split, without the file's header; ``rest`` completes the last one."""
    def record() -> str:
        text = "\n".join(held)
        return text.replace("\r\n", "\n").removesuffix("\r") if end == "\r\n" else text

    held = None if quoted else []
    header = False
    for offset, line in lines:
        header = header or offset == 0
        quoted = ends_quoted(line, quoted)
        if held is not None:
            held.append(line)
        if quoted:
            continue
        text = record() if held else ""
        held = []
        if text and header:
            header = False
        elif text:
            yield f'"{text}"' if text.isspace() else text  # Spark skips lines that look blank
    if held and not header:
        held[-1] += rest
        yield record()


def csv_records(sc: SparkContext, path: str) -> RDD | None:
    """Every record below the headers of the CSV files at ``path``, as text.

    None if lines end in ``\\r`` alone: such files can't be split. Of each split, three values
    reach the driver, and the rest of one record where a split starts within it.
    """
    lines = sc.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n",
              "mapreduce.input.fileinputformat.input.dir.recursive": "true"})
    summaries = lines.mapPartitions(_summary).collect()
    if any(end == "\r" for end, _, _ in summaries):
        return None
    starts, ends, quoted = [], [], False
    for end, outside, within in summaries:
        starts.append(quoted and not end)
        ends.append(end or (ends[-1] if ends else "\n"))
        quoted = within if starts[-1] else outside
    cut = [i for i, within in enumerate(starts) if within]
    rests: dict[int, str] = {}
    if cut:
        for i, (text, more) in reversed(list(zip(cut, sc.runJob(lines, _rest, cut)))):
            rests[i] = text + (rests.get(i + 1, "") if more else "")
    return lines.mapPartitionsWithIndex(
        lambda i, part: _records(part, starts[i], ends[i], rests.get(i + 1, "")))
