"""Reading and writing the stored tables, requests and landed archive replies."""
