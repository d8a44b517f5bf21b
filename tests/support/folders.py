from pathlib import Path


def write_files(root: Path, contents: dict[str, bytes]) -> str:
    """Write each file to its relative path under the root directory and return the root path."""
    for relative_path, content in contents.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)
