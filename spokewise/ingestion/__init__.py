"""Ingestion of landed JSON documents into validated snapshot rows and station records."""
