"""Readers and writers for files, tables, uploads, web pages and the station API."""
