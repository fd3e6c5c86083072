SELECT * FROM revised_cells
