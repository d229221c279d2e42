"""gridload: spreadsheet reports into warehouse tables, on Spark.

Decodes workbooks in parallel, reshapes list, cross-tab and repeating-block
sheets into long records, cleans and types the values, resolves names to
dimension ids and appends only the rows that are new, keeping a table of
rejected records and a status for every sheet and upload.
"""
