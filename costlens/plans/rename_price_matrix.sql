-- The price matrix under canonical names.
SELECT EclipseMatrixId AS price_class_matrix_id, EffectiveDate AS effective_date, MatrixID_ADJ AS matrix_adj_id,
    PM_Part1 AS pm_1, PM_Part2 AS pm_2, PM_Part3 AS pm_3, PriceFormulaCleaned AS price_formula
FROM price_class_matrix
