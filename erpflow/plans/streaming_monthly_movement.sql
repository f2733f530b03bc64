-- uses: monthly_movement
SELECT * FROM monthly_movement
