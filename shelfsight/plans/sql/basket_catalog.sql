SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM products p JOIN aisles a USING (aisle_id) JOIN departments d USING (department_id)
