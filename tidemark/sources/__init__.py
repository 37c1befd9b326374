"""Readers and writers: landed tables, catalog, workbook cells, stored pages, lake."""
