"""Reading and writing feeds, history tables, ledgers and exports."""
