"""The capacity warehouse model, its reporting views and its analytical reports."""
