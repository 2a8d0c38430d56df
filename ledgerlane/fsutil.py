"""Filesystem access for executor-side helpers, through ``pyarrow.fs``.

``resolve_path`` is built inside a function so that helpers using it ship
to executors by value.
"""

from __future__ import annotations

import uuid


def _build_resolver():
    def resolve_path(path: str):
        """(filesystem, path inside it) for a local path, a ``file:`` URI or any other URI."""
        import pyarrow.fs as pafs

        if path.startswith("file:"):
            local = path[len("file:"):]
            if local.startswith("//"):
                local = local[2:]
            return pafs.LocalFileSystem(), local
        if "://" in path:
            return pafs.FileSystem.from_uri(path)
        return pafs.LocalFileSystem(), path

    return resolve_path


resolve_path = _build_resolver()


def exists(path: str) -> bool:
    import pyarrow.fs as pafs

    fs, p = resolve_path(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def touch(path: str) -> None:
    fs, p = resolve_path(path)
    with fs.open_output_stream(p) as out:
        out.write(b"")


def subdirectories(path: str) -> list[str]:
    import pyarrow.fs as pafs

    fs, p = resolve_path(path)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False, allow_not_found=True))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory)


def read_text(path: str) -> str:
    fs, p = resolve_path(path)
    with fs.open_input_stream(p, compression=None) as stream:
        return stream.read().decode()


def write_new(path: str, text: str) -> None:
    """Write a small file whole or not at all; an error when the name is taken."""
    fs, p = resolve_path(path)
    temporary = f"{p}.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(temporary) as out:
        out.write(text.encode())
    if exists(path):
        raise FileExistsError(f"{path} exists: another writer was faster")
    fs.move(temporary, p)


def file_names(path: str) -> list[str]:
    """Names of the files directly inside a directory; none when it is missing."""
    import pyarrow.fs as pafs

    fs, p = resolve_path(path)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False, allow_not_found=True))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.File)
