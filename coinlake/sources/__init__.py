"""Reading and writing tables: bronze scans, landing files, bookmarks, merges."""
