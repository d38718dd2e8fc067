from remanso.cli import main

main()
