"""Readers and flatteners for landed exports, workbooks and saved API pages."""
