"""Column expressions for invoice line rules, exact monetary arithmetic and string parsing."""
