"""Sources and sinks: warehouse tables, the table store, uploads and the workbook decoder."""
