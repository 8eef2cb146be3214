"""Readers, validation of delivered logs, and versioned stores."""

from berth.sources.tables import Tables, read_table, table_path
from berth.sources.store import SnapshotStore, ensure_checkpoint_dir, store_root, job_folder, new_run_folder

__all__ = ["Tables", "read_table", "table_path", "SnapshotStore", "ensure_checkpoint_dir", "store_root", "job_folder", "new_run_folder"]
