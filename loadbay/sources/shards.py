"""All-or-nothing commit protocol for shard sets named ``<prefix>-00000-of-00008<suffix>``.

Tasks stage files in a work directory next to the output directory, and the files are renamed into
place only after all are written. Shards from a previous run are archived in the work directory, not
deleted. A marker file there records whether the set is committed or which moves are in progress, so
that a publish interrupted by a crash can be rolled back.
"""

import json
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyarrow import fs

from loadbay.errors import LoadRejectedError
from loadbay.sources.storage import (
    NewFolder,
    children,
    exists,
    resolve_uri,
    read_file,
    work_folder,
    work_folders,
    write_file,
)
from loadbay.sources.tables import PendingLoad

_MOVE_THREADS = 32
_COMMITTED_MARKER = b'{"state": "committed"}'


def shard_name(prefix: str, number: int, count: int, suffix: str) -> str:
    return f"{prefix}-{number:05d}-of-{count:05d}{suffix}"


def staging_folder(prefix: str) -> NewFolder:
    """Create a staging directory, separate from the output, whose files can be published by renaming."""
    return NewFolder(work_folder(prefix.rpartition("/")[0]), "staging")


def published_shards(prefix: str, suffix: str) -> list[str]:
    """List the current shard paths for ``prefix``, regardless of the shard count in their names."""
    folder, _, stem = prefix.rpartition("/")
    pattern = re.compile(
        rf"{re.escape(stem)}-[0-9]{{5,}}-of-[0-9]{{5,}}{re.escape(suffix)}"
    )
    return sorted(
        f.path for f in children(folder) if f.is_file and pattern.fullmatch(f.base_name)
    )


def is_complete(prefix: str, suffix: str) -> bool:
    """Run recovery, then return whether the shards at ``prefix`` form exactly one complete set."""
    recover_shards(prefix, suffix)
    actual_paths, (_, stem) = published_shards(prefix, suffix), resolve_uri(prefix)
    expected_paths = {
        shard_name(stem, number, len(actual_paths), suffix)
        for number in range(len(actual_paths))
    }
    return bool(actual_paths) and set(actual_paths) == expected_paths


def publish_shards(
    staged: Sequence[str], prefix: str, suffix: str, along: PendingLoad | None = None
) -> list[str]:
    """Replace the shards at ``prefix`` with the ``staged`` files, restoring the previous shards on failure.

    ``along`` is an optional table load, such as the shards' labels, to publish in the same transaction.
    Its commit is also the commit point for the shards.
    """
    recover_shards(prefix, suffix)
    filesystem, stem = resolve_uri(prefix)
    filesystem.create_dir(stem.rpartition("/")[0])
    archive_moves = {}
    if previous_shards := published_shards(prefix, suffix):
        _, archive_dir = resolve_uri(
            NewFolder(work_folder(prefix.rpartition("/")[0]), "replaced").uri
        )
        archive_moves = {
            path: f"{archive_dir}/{path.rpartition('/')[2]}.replaced"
            for path in previous_shards
        }
    publish_moves = {
        path: shard_name(stem, number, len(staged), suffix)
        for number, path in enumerate(staged)
    }
    plan = {
        "retired": archive_moves,
        "placed": publish_moves,
        "commit_file": along and along.commit_file,
    }
    marker = _marker_path(prefix, suffix)
    try:
        for state, moves in (("retiring", archive_moves), ("placing", publish_moves)):
            write_file(marker, json.dumps({**plan, "state": state}).encode())
            _move_all(filesystem, moves)
        if along is not None:
            along.publish()
        write_file(marker, _COMMITTED_MARKER)
    except BaseException:
        recover_shards(prefix, suffix)
        raise
    return [
        shard_name(prefix, number, len(staged), suffix) for number in range(len(staged))
    ]


def recover_shards(prefix: str, suffix: str) -> None:
    """Recover an interrupted publish: finalize it if its table load was committed, otherwise roll it back."""
    marker, (filesystem, _) = _marker_path(prefix, suffix), resolve_uri(prefix)
    plan = json.loads(read_file(marker) or _COMMITTED_MARKER)
    if plan["state"] == "committed":
        return
    if not (plan["commit_file"] and exists(plan["commit_file"])):
        if plan["state"] == "placing":
            _rollback_moves(filesystem, plan["placed"])
            write_file(marker, json.dumps({**plan, "state": "retiring"}).encode())
        _rollback_moves(filesystem, plan["retired"])
    write_file(marker, _COMMITTED_MARKER)


def check_no_partial_shards(folder: str) -> None:
    """Raise if ``folder`` has an uncommitted shard set, so readers do not treat partial output as complete."""
    for work_dir in work_folders(folder):
        for marker in children(f"{work_dir}/markers"):
            if marker.extension == "json" and marker.size != len(_COMMITTED_MARKER):
                raise LoadRejectedError(
                    f"shards in {folder} are being published, or need recovering: see {marker.path}"
                )


def _marker_path(prefix: str, suffix: str) -> str:
    folder, _, stem = prefix.rpartition("/")
    return f"{work_folder(folder)}/markers/{stem}{suffix}.json"


def _move_all(filesystem: fs.FileSystem, moves: Mapping[str, str]) -> None:
    with ThreadPoolExecutor(_MOVE_THREADS) as pool:
        list(pool.map(filesystem.move, moves.keys(), moves.values()))


def _rollback_moves(filesystem: fs.FileSystem, moves: Mapping[str, str]) -> None:
    targets = filesystem.get_file_info(list(moves.values()))
    _move_all(
        filesystem,
        {
            moves[source]: source
            for source, target in zip(moves, targets)
            if target.is_file
        },
    )
