"""Column expressions shared by the operators: parsing, fallbacks, flags and colours."""

from tenantlens.functions.columns import *
