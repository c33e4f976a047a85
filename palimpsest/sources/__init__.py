"""Reading and defining the source, edit and view tables."""
