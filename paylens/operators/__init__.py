"""Relational building blocks: unified orders, latest-per-key, tickets, appeals."""
