"""Reading the order, product and delivery tables, and parsing delivered CSV feeds."""
